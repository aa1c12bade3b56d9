"""What the exact matching queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

RESOLVE_LOCATIONS = r"""
WITH locations AS (
    SELECT location, count(*) AS postings,
           regexp_extract_all(location, '[^,\x09-\x0d\x85\pZ](?:[^,]*[^,\x09-\x0d\x85\pZ])?') AS pieces
    FROM raw_postings WHERE location IS NOT NULL GROUP BY location
),
keyed AS (
    SELECT *, list_transform(pieces, lambda piece: lower(replace(piece, 'İ', 'i' || chr(775)))) AS keys FROM locations
),
places AS (
    SELECT keys AS place, sum(postings) AS attested, first(pieces ORDER BY postings DESC, pieces) AS spelled
    FROM (SELECT keys, pieces, sum(postings) AS postings FROM keyed WHERE len(pieces) = 2 GROUP BY ALL)
    GROUP BY keys
)
SELECT location, first(spelled[1] ORDER BY attested DESC, spelled) AS city,
       first(spelled[2] ORDER BY attested DESC, spelled) AS region, postings, count(place) AS candidates
FROM keyed LEFT JOIN places ON keys = place[:1]
    OR contains(',' || array_to_string(keys, ',') || ',', ',' || array_to_string(place, ',') || ',')
GROUP BY location, postings
"""
