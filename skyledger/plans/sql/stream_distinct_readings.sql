SELECT DISTINCT * FROM readings
