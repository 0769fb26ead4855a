SELECT code, path, len(chain)::INTEGER AS depth, department FROM tree WHERE path IS NOT NULL
