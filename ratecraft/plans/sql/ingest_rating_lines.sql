SELECT source_file, line_no, user_id, item_id, rating, epoch_s, received_at FROM parsed WHERE reason IS NULL
