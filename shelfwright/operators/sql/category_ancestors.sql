SELECT code, unnest(chain) AS ancestor, (generate_subscripts(chain, 1) - 1)::INTEGER AS distance,
       unnest(names) AS ancestor_name
FROM tree WHERE path IS NOT NULL
