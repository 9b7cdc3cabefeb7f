SELECT * FROM f
