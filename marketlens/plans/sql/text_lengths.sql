SELECT conv_id, turn, role, CAST(coalesce(length(text), 0) AS INTEGER) AS chars,
  CAST(CASE WHEN text IS NULL OR trim(regexp_replace(text, '\s+', ' ', 'g')) = '' THEN 0
       ELSE len(string_split(trim(regexp_replace(text, '\s+', ' ', 'g')), ' ')) END AS INTEGER) AS words
FROM conversations
