import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillyield.sources.raw import SourceFolder
from tillyield.sources.schemas import RAW_SCHEMAS

# Masters of made-up chains; the spelling of regions differs in outer white space.
PRODUCTS = ["1,tea,1,10", "2,rice,2,20", "3,soap,2,5", "4,tea优惠券,1,0"]
STORES = ["1,A,East,X,2020-01-01", "2,B, East,X,2020-01-01", "3,C,East ,X,2020-01-01", "4,D,West,Y,2020-01-01"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillyield-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def chain(scratch):
    """Write an export from receipts ``(id, store, member, date[, uploaded])`` and lines ``(id, product, units, list, promo, member)``."""

    def write(receipts, lines, stores=STORES, products=PRODUCTS):
        numbered = [(o, 1 + sum(x[0] == o for x in lines[:i]), *rest) for i, (o, *rest) in enumerate(lines)]
        tables = {
            "dim_category": ["1,drinks,food", "2,home,home"],
            "dim_product": products,
            "dim_store": stores,
            "dim_member": ["1,M,2025-01-01,gold,1"],
            "fct_order": [
                f"{o},{s},{m or ''},{d}T10:00:00,{(up or [d])[0]}{'' if up and 'T' in up[0] else 'T12:00:00'},POS"
                for o, s, m, d, *up in receipts
            ],
            "fct_order_line": [",".join("" if v is None else str(v) for v in line) for line in numbered],
        }
        for name, rows in tables.items():
            with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as out:
                out.write("\n".join([",".join(RAW_SCHEMAS[name].names), *rows]) + "\n")
        return SourceFolder(scratch, "csv")

    return write
