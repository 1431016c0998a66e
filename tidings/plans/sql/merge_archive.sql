SELECT coalesce(h."id", a."id") AS "id",
  coalesce(h."account", a."account") AS "account",
  coalesce(h."url", a."url") AS "url",
  coalesce(h."date", a."date") AS "date",
  coalesce(h."headline", a."headline") AS "headline",
  coalesce(h."links", a."links") AS "links",
  coalesce(h."media", a."media") AS "media",
  coalesce(h."replies", a."replies") AS "replies",
  coalesce(h."retweets", a."retweets") AS "retweets",
  coalesce(h."likes", a."likes") AS "likes",
  coalesce(h."quotes", a."quotes") AS "quotes",
  coalesce(h."locations", a."locations") AS "locations",
  coalesce(h."persons", a."persons") AS "persons",
  coalesce(h."organisations", a."organisations") AS "organisations",
  coalesce(h."events", a."events") AS "events",
  coalesce(h."groups", a."groups") AS "groups",
  coalesce(h."places", a."places") AS "places",
  coalesce(h."objects", a."objects") AS "objects"
FROM headlines h FULL JOIN archive_headlines a ON h.id = a.id
