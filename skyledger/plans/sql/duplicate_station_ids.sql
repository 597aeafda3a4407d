SELECT * FROM repeated_ids
