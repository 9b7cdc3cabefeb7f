"""The rating study: the chain of tables every analysis and model starts from.

    ratings --clean--> R --join titles, derive--> F --outer split--> development / validation
                                                   development --inner split--> train / test

Each table is built on first use, written as Parquet below the shared checkpoint
folder and read back, so later jobs start from files instead of re-running (and
re-shuffling) the whole upstream plan, and a lost executor only costs a re-read.

``split`` is a plain column of the stored splits. Folders for its values would make Spark
sort every task's rows by it first, and these rows are many times larger in memory than in
the files.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import cleaning, effects, features, splits
from ratecraft.operators.penalties import penalty_sweep
from ratecraft.session import Workspace
from ratecraft.sources import tables

OUTER_SEED, INNER_SEED, HOLDOUT_FRACTION = 1, 17, "0.1"
COARSE_GRID = [i / 4 for i in range(41)]        # 0 to 10 by 0.25
FINE_GRID = [i / 10 for i in range(30, 81)]     # 3 to 8 by 0.1
REGULARIZED_LAMBDA = 5.25
EFFECT_KEYS = ["item_id", "user_id", "review_lag"]


class RatingStudy:
    """Lazily built, written-once tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.ws = workspace or Workspace(spark)

    # -- inputs -----------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def vocab(self) -> list[tuple[str, str, str]]:
        return features.vocabulary(self.table("genre_vocab"))

    @property
    def flags(self) -> list[str]:
        return [name for name, _, _ in self.vocab]

    # -- clean snapshot and features ------------------------------------------------
    @cached_property
    def _cleaned(self) -> tuple[DataFrame, DataFrame]:
        clean, quarantined = cleaning.clean_ratings(self.table("ratings"))
        return (self.ws.write(clean, "clean_ratings"),
                self.ws.write(quarantined, "rating_quarantine"))

    @property
    def clean(self) -> DataFrame:
        """R: one valid, newest rating per (user, item)."""
        return self._cleaned[0]

    @property
    def quarantine(self) -> DataFrame:
        return self._cleaned[1]

    @cached_property
    def features(self) -> DataFrame:
        """F: the 28-column feature table."""
        return self.ws.write(features.feature_table(self.clean, self.table("titles"), self.vocab),
                             "features")

    # -- splits -------------------------------------------------------------------------
    @cached_property
    def outer_split(self) -> DataFrame:
        """Every F row labelled development or validation."""
        labelled = splits.split_return_cold(self.features, OUTER_SEED, HOLDOUT_FRACTION,
                                            materialize=self._materializer("outer"))
        return self.ws.write(labelled, "outer_split")

    @property
    def development(self) -> DataFrame:
        return self.outer_split.filter(F.col("split") == "development").drop("split")

    @property
    def validation(self) -> DataFrame:
        return self.outer_split.filter(F.col("split") == "validation").drop("split")

    @cached_property
    def inner_split(self) -> DataFrame:
        """Development rows labelled train or test; cold test rows are dropped."""
        labelled = splits.split_drop_cold(self.development, INNER_SEED, HOLDOUT_FRACTION,
                                          materialize=self._materializer("inner"))
        return self.ws.write(labelled, "inner_split")

    @property
    def train(self) -> DataFrame:
        return self.inner_split.filter(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.inner_split.filter(F.col("split") == "test").drop("split")

    # -- models -------------------------------------------------------------------------
    def _materializer(self, prefix: str):
        return lambda df, name: self.ws.write(df, f"{prefix}_{name}")

    @cached_property
    def train_mean(self) -> float:
        return float(self.train.agg(F.avg("rating")).first()[0])

    @cached_property
    def lag_model(self) -> effects.AdditiveModel:
        """Item, user and lag effects (no penalty) fitted on train, flags carried along."""
        return effects.fit_additive(self.train, EFFECT_KEYS, [0.0], carry=self.flags,
                                    materialize=self._materializer("lag_model"))

    @cached_property
    def tag_effects(self) -> DataFrame:
        """Mean residual of the lag model per genre flag: one row for each entry of the vocabulary."""
        return self.ws.write(effects.flag_effects(self.lag_model, self.flags), "tag_effects")

    def penalty_errors(self, split: DataFrame, held_out: str, lambdas: list[float], name: str,
                       mu: float | None = None) -> DataFrame:
        """Error per lambda on the ``held_out`` rows of ``split``, of the model fitted on the others."""
        part = F.when(F.col("split") == held_out, 1).otherwise(0)
        return penalty_sweep(split.select(*EFFECT_KEYS, "rating", part.alias("part")), lambdas,
                             self._materializer(name), mu=mu)

    @cached_property
    def coarse_sweep(self) -> DataFrame:
        """Test RMSE per lambda on the 41-value grid, all fitted in one pass."""
        return self.ws.write(self.penalty_errors(self.inner_split, "test", COARSE_GRID, "sweep").drop("fit"),
                             "coarse_sweep")

    @cached_property
    def best_lambda(self) -> tuple[float | None, float | None]:
        row = effects.best_lambda(self.coarse_sweep).first()
        return (row["lam"], row["rmse"]) if row else (None, None)

    def regularized_model(self, lam: float) -> effects.AdditiveModel:
        return effects.fit_additive(self.train, EFFECT_KEYS, [lam],
                                    materialize=self._materializer(f"reg_{str(lam).replace('.', '_')}"))


_STUDIES: dict[tuple[str, str], tuple[tuple, RatingStudy]] = {}
_LOCK = threading.Lock()


def study_for(spark: SparkSession, data_dir: str) -> RatingStudy:
    """The study of ``data_dir`` for this Spark application.

    It is created on first use, and again once a file of a table it reads has changed. The
    tables of the former study stay until it is released, since results may still read them.
    """
    key = (spark.sparkContext.applicationId, str(data_dir).rstrip("/"))
    now = tables.file_versions(spark, data_dir)
    with _LOCK:
        if key not in _STUDIES or _STUDIES[key][0] != now:
            _STUDIES[key] = now, RatingStudy(spark, data_dir)
        return _STUDIES[key][1]


def release_study(spark: SparkSession, data_dir: str) -> None:
    """Forget the study of ``data_dir`` and delete the tables it has written."""
    with _LOCK:
        found = _STUDIES.pop((spark.sparkContext.applicationId, str(data_dir).rstrip("/")), None)
    if found:
        found[1].ws.release()
