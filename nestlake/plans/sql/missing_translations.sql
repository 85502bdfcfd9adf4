-- Triggers lacking a non-blank label in a language other triggers have.
WITH l AS (SELECT id, n.language.name AS language, regexp_replace(n.name, '^\s+|\s+$', '', 'g') AS label FROM (SELECT id, unnest(names) AS n FROM trigger_raw)),
langs AS (SELECT DISTINCT language FROM l WHERE language IS NOT NULL),
ids AS (SELECT DISTINCT id FROM trigger_raw)
SELECT ids.id AS evol_trigger_id, langs.language FROM ids CROSS JOIN langs
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = ids.id AND l.language = langs.language AND length(l.label) > 0)
