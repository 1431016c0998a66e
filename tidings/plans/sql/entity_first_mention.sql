WITH m AS (
  SELECT id, account, date, 'locations' AS label, unnest(coalesce(locations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'persons' AS label, unnest(coalesce(persons, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'organisations' AS label, unnest(coalesce(organisations, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'events' AS label, unnest(coalesce(events, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'groups' AS label, unnest(coalesce(groups, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'places' AS label, unnest(coalesce(places, CAST([] AS VARCHAR[]))) AS lemma FROM headlines
  UNION ALL SELECT id, account, date, 'objects' AS label, unnest(coalesce(objects, CAST([] AS VARCHAR[]))) AS lemma FROM headlines),
f AS (SELECT label, lemma, arg_min(struct_pack(d := date, i := id, a := account), struct_pack(d := date, i := id)) AS x,
             count(DISTINCT account) AS n_accounts FROM m GROUP BY 1, 2)
SELECT label, lemma, x.d AS first_date, x.a AS first_account, x.i AS first_id, n_accounts FROM f
