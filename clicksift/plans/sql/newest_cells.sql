SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM auditor_cells
GROUP BY row_key, family, qualifier
