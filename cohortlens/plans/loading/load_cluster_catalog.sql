SELECT *, len([piece FOR piece IN string_split(coalesce(members, ''), ';') IF piece <> ''])
           AS n_members
FROM (
    SELECT line_id, cluster_id,
           nullif(nullif(cluster_name, ''), 'NA') AS cluster_name,
           nullif(nullif(synonyms, ''), 'NA') AS synonyms,
           nullif(nullif(organism, ''), 'NA') AS organism,
           nullif(nullif(members, ''), 'NA') AS members
    FROM file_entries
)
