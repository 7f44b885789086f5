SELECT toc_id, owner_id, CAST(len(numbers) AS INTEGER) AS depth, outline, title FROM {{contents}}
