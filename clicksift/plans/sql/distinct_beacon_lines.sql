SELECT DISTINCT file_name, line FROM beacon_lines
