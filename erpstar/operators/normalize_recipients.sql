-- Each operator's address cell as an ordered list without blanks or case-insensitive repeats.
WITH p AS (
  SELECT id, list_filter(list_transform(string_split(coalesce(email, ''), ','),
                                        lambda x: regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')),
                         lambda x: x <> '') AS parts
  FROM operators
)
SELECT id, list_filter(parts, lambda x, i: list_position(list_transform(parts, lambda y: lower(y)), lower(x)) = i) AS addresses
FROM p
