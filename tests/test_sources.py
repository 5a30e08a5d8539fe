"""The delimited-text reader keeps text exactly and types columns as declared."""

from __future__ import annotations

from shopgrid.sources.csv import read_csv
from shopgrid.sources.tables import SCHEMAS


def test_quotes_commas_and_non_ascii_survive(spark, tmp_path):
    # Made-up catalog lines for the test.
    text = (
        "item_id,item_name,item_category_id\n"
        '1,"Mall ""A, B"" x",3\n'
        '2,"  Ёжик [PC, Цифровая версия]  ",\n'
        '3,"",7\n'
        "4,,7\n"
    )
    path = tmp_path / "items.csv"
    path.write_text(text, encoding="utf-8")
    rows = sorted(tuple(r) for r in read_csv(spark, str(path), SCHEMAS["item_catalog"]).collect())
    assert rows == [
        (1, 'Mall "A, B" x', 3),
        (2, "  Ёжик [PC, Цифровая версия]  ", None),
        (3, "", 7),
        (4, None, 7),
    ]


def test_null_tokens_apply_to_every_column(spark, tmp_path):
    path = tmp_path / "items.csv"
    path.write_text('item_id,item_name,item_category_id\n1,NA,NA\n2,"b",5\n', encoding="utf-8")
    df = read_csv(spark, str(path), SCHEMAS["item_catalog"], null_tokens=("NA",))
    assert sorted(tuple(r) for r in df.collect()) == [(1, None, None), (2, "b", 5)]
    assert df.schema == SCHEMAS["item_catalog"]


def test_line_breaks_inference_and_tokens_of_one_column(spark, tmp_path):
    # Made-up catalog lines for the test; one title is the very text that means "missing" elsewhere.
    path = tmp_path / "items.csv"
    path.write_text('id,title,price,note,code\n1,"NA",NA,,7\n2,"two\nlines, ""x""",1.5,,08\n3,"",2,,\n', encoding="utf-8")
    df = read_csv(spark, str(path), null_tokens={"price": ("NA",)})
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("id", "bigint"), ("title", "string"), ("price", "double"), ("note", "double"), ("code", "bigint"),
    ]
    assert sorted(tuple(r) for r in df.collect()) == [
        (1, "NA", None, None, 7), (2, 'two\nlines, "x"', 1.5, None, 8), (3, "", 2.0, None, None),
    ]


def test_round_trip_of_the_catalog(spark, tiny_dir, tmp_path):
    items = spark.read.parquet(f"{tiny_dir}/item_catalog.parquet")
    out = str(tmp_path / "catalog")
    writer = items.write.option("header", True).option("quote", '"').option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out)
    back = read_csv(spark, out, SCHEMAS["item_catalog"])
    assert back.exceptAll(items).count() == 0 and items.exceptAll(back).count() == 0
