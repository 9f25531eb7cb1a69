"""Small address tables built by the tests."""

from pyspark.sql import types as T

from gazetteer.schema import address_schema

# A twelve-row tree: region, district, town, village, streets and a garden
# territory, with one street whose parent is missing.
GOLDEN = [
    (1, "r", None, 1, "Северная", "обл"),
    (2, "d", "r", 3, "Красный", "р-н"),
    (3, "c", "d", 4, "Красноград", "г"),
    (4, "v", "c", 6, "Красный Бор", "с"),
    (5, "s", "v", 7, "Лесная", "ул"),
    (6, "x", "s", 91, "Лесной", "тер"),
    (7, "t", "r", 7, "Лесная", "гск"),
    (8, "u", "v", 7, "Залесная", "ул"),
    (9, "w", "c", 7, "Малая Лесная", "пер"),
    (10, "o", "missing", 7, "Лесная", "ул"),
    (11, "p", "c", 90, "Заря", "снт"),
    (12, "q", "p", 7, "Садовая", "ул"),
]


def address_rows(spark, rows, region="77"):
    """Address rows (id, aoguid, parentguid, aolevel, formalname, shortname), the rest filled in."""
    schema = address_schema()
    full = []
    for r in rows:
        rec = dict.fromkeys(schema.names)
        rec.update(id=r[0], aoguid=r[1], parentguid=r[2], aolevel=r[3], formalname=r[4], shortname=r[5])
        rec.update(aoid="aoid-" + r[1], regioncode=region, actstatus=1, currstatus=0, centstatus=0,
                   livestatus=True, ifnsul="7701")
        full.append(tuple(rec[n] for n in schema.names))
    return spark.createDataFrame(full, schema)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


LEDGER = T.StructType([
    T.StructField("release_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("applied_date", T.DateType()),
])
