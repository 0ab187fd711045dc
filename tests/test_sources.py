"""Reading exports in all their forms, and measures of a small chain worked out by hand."""

from decimal import Decimal

import pytest
from tillyield.operators import facts, quality
from tillyield.sources.csv_format import WRITE_OPTIONS
from tillyield.sources.raw import RetailTables, SourceFolder, read_raw
from tillyield.sources.schemas import RAW_SCHEMAS

# A made-up chain: a coupon beside a real product of a similar name, missing discounts, two equal
# lines, a coupon-only receipt, a receipt without lines, an idle store and an idle member.
SMALL = {
    "dim_category": ["1,烟,", "2,酒,", "3,食品,", "4,日用,"],
    "dim_product": ["1,香烟,1,100", "2,白酒,2,200", "3,饼干,3,10", "4,毛巾,4,20", "5,压力锅,4,300", "6,压力锅优惠券,4,0"],
    "dim_store": [f"{i},{i}店,{r},城,2020-01-01" for i, r in enumerate(["华东", "华东", "华南", "华南"], 1)],
    "dim_member": [f"{i},M{i},2025-01-01,普通会员,1" for i in (1, 2, 3)],
    "fct_order": [
        f"{o},{s},{m},{d}T10:00:00,{d}T11:00:00,POS"
        for o, d, s, m in [
            (1, "2026-01-28", 1, 1),
            (2, "2026-01-31", 1, ""),
            (3, "2026-02-27", 1, 2),
            (4, "2026-02-28", 1, 1),
            (5, "2026-02-28", 3, ""),
            (6, "2026-03-01", 1, ""),
            (7, "2026-03-03", 1, 1),
            (8, "2026-03-31", 2, 2),
            (9, "2026-03-31", 3, ""),
            (10, "2026-03-31", 2, ""),
        ]
    ],
    "fct_order_line": [
        "1,1,1,2,200,10,9.5",
        "2,1,2,1,200,,",
        "3,1,1,1,100,0,5",
        "4,1,2,1,200,20,9",
        "4,2,3,5,50,0,2.5",
        "4,3,3,5,50,0,2.5",
        "5,1,1,3,300,15,0",
        "6,1,3,6,60,0,0",
        "6,2,6,1,0,0,0",
        "7,1,4,2,40,4,1.8",
        "8,1,1,4,400,0,20",
        "8,2,2,1,200,10,9.5",
        "9,1,6,1,0,0,0",
    ],
}


@pytest.fixture
def chain(scratch):
    for name, rows in SMALL.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as out:
            out.write("\n".join([",".join(RAW_SCHEMAS[name].names), *rows]) + "\n")
    return SourceFolder(scratch, "csv")


def test_missing_columns_and_malformed_values_fail(spark, chain, scratch, sf_small):
    with open(f"{scratch}/dim_store.csv", "a", encoding="utf-8") as out:
        out.write("x,5店,华南,城,2020-01-01\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        read_raw(spark, chain, "dim_store").collect()
    spark.read.parquet(f"{sf_small}/fct_order_line.parquet").withColumnRenamed("member_discount", "md").write.parquet(
        f"{scratch}/fct_order_line.parquet"
    )
    with pytest.raises(ValueError, match="member_discount"):
        read_raw(spark, str(scratch), "fct_order_line")



def test_awkward_text_survives_csv(spark, scratch):
    texts = ["", " ", "  a\t", '"', 'say ""hi"", ok', "\\", 'a\\"b,c', "x\ny", "x\r\ny", "\r", "#1", "\ufeffz", "日本\u3000", "NULL", "e\u0301"]
    rows = [(i, text, other, None) for i, (text, other) in enumerate(zip(texts, [*reversed(texts[1:]), None]))] + [(99, "a", None, None)] * 2
    table = spark.createDataFrame(rows, "category_id bigint, category_name string, department string, extra string").repartition(2)
    table.write.options(**WRITE_OPTIONS).csv(f"{scratch}/dim_category.csv")
    back = read_raw(spark, SourceFolder(scratch, "csv"), "dim_category").collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(repr(r[:3]) for r in rows)


def test_files_with_crlf_lines_are_read(spark, scratch):
    with open(f"{scratch}/dim_product.csv", "w", encoding="utf-8", newline="") as out:
        out.write('product_id,product_name,category_id,list_price\r\n1,"say ""hi"", ok",,2.50\r\n2,"two\r\nlines",7,\r\n')
    products = read_raw(spark, SourceFolder(scratch, "csv"), "dim_product").collect()
    # Line breaks inside a field follow the file's: the parser reads each as one line feed.
    assert list(map(tuple, products)) == [(1, 'say "hi", ok', None, Decimal("2.50")), (2, "two\nlines", 7, None)]


def test_many_different_values_are_counted_in_more_tasks(spark, monkeypatch):
    table = spark.range(3000).selectExpr("id div 2 as a", "if(id % 3 = 0, null, cast(id % 5 as decimal(9, 2))) as b")
    few = sorted(quality.column_profile(table, "t").collect())
    monkeypatch.setattr(quality, "FOLDED_FIRST", 100)
    monkeypatch.setattr(quality, "VALUES_PER_TASK", 100)
    assert sorted(quality.column_profile(table, "t").collect()) == few
    assert [r["distinct_count"] for r in few] == [1500, 5]
    assert quality.different_values(table, "a", 1500).rdd.getNumPartitions() == 15


def test_receipts_of_large_exports_get_more_partitions(spark, sf_small, monkeypatch):
    def folded() -> tuple[int, list]:
        sales = RetailTables(spark, sf_small).sales
        return sales.rdd.getNumPartitions(), sorted(sales.select("order_id", "line_no", "net_revenue").collect())

    few, rows = folded()
    monkeypatch.setattr(facts, "LINES_PER_TASK", 500)
    many, same = folded()
    assert few <= 4 < RetailTables(spark, sf_small).lines.count() / 500 <= many
    assert same == rows
