"""Rows as a database hands them over, without a database."""

from fixtures import headline_row
from tidings import schemas
from tidings.sources.jdbc import as_declared, with_text_lists


def _rows(spark):
    row = list(headline_row(1, "a", "2021-03-01 09:00:00"))
    row[5], row[11], row[12] = ["https://a/,b", 'x "y" \\'], ["Gent", "null", "", "a b"], None
    return spark.createDataFrame([tuple(row), headline_row(2, "b", "2021-03-02 09:00:00")], schemas.HEADLINES)


def test_tables_with_text_lists_load_typed(spark):
    rows = _rows(spark)
    text = with_text_lists(rows)
    assert dict(text.dtypes)["links"] == dict(text.dtypes)["persons"] == "string"
    for given in (text, rows):
        loaded = as_declared(given.select(*reversed(given.columns)), 'news."headlines"')
        assert loaded.schema.simpleString() == schemas.HEADLINES.simpleString()
        assert sorted(loaded.collect()) == sorted(rows.collect())
    assert as_declared(text, "other").columns == text.columns
