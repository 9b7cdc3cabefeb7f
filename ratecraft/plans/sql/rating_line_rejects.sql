SELECT source_file, line_no, value, received_at, reason FROM parsed WHERE reason IS NOT NULL
