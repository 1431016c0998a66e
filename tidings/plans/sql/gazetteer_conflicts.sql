WITH per_surface AS (SELECT surface, count(*) AS n FROM gazetteer GROUP BY surface)
SELECT 'multi_label' AS finding, surface, count(*) AS n FROM gazetteer GROUP BY surface HAVING count(DISTINCT label) >= 2
UNION ALL
SELECT 'multi_lemma', surface, sum(n) FROM (
  SELECT surface, label, count(*) AS n FROM gazetteer GROUP BY surface, label HAVING count(DISTINCT lemma) >= 2) GROUP BY surface
UNION ALL
SELECT 'case_variant', p.surface, p.n FROM per_surface p
  WHERE (SELECT count(*) FROM per_surface q WHERE lower(q.surface) = lower(p.surface)) >= 2
UNION ALL
SELECT 'blank_edges', surface, n FROM per_surface WHERE regexp_matches(surface, '^\s|\s$')
UNION ALL
SELECT 'repeated_row', surface, sum(n) FROM (
  SELECT surface, label, lemma, count(*) AS n FROM gazetteer GROUP BY 1, 2, 3 HAVING count(*) >= 2) GROUP BY surface
