-- One label column per language, per trigger.
WITH l AS (SELECT id, n.language.name AS language, regexp_replace(n.name, '^\s+|\s+$', '', 'g') AS label FROM (SELECT id, unnest(names) AS n FROM trigger_raw)
           WHERE n.name IS NOT NULL)
SELECT t.id AS evol_trigger_id, min(t.name) AS name,
       (SELECT min(label) FROM l WHERE l.id = t.id AND language = 'en') AS label_en,
       (SELECT min(label) FROM l WHERE l.id = t.id AND language = 'fr') AS label_fr,
       (SELECT min(label) FROM l WHERE l.id = t.id AND language = 'de') AS label_de,
       (SELECT min(label) FROM l WHERE l.id = t.id AND language = 'es') AS label_es,
       (SELECT min(label) FROM l WHERE l.id = t.id AND language = 'ja') AS label_ja
FROM trigger_raw t GROUP BY t.id
