"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

import decimal
import glob
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, location: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return format(decimal.Decimal(str(v)).normalize(), "f") if v == v else None
    if hasattr(v, "isoformat"):
        s = v.isoformat()
        return s[:-9] if s.endswith("T00:00:00") else s.replace("T", " ")
    return str(v)


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple("\x00" if x is None else x for x in r))


def assert_same(spark_df, sql: str, location: str, columns=None):
    columns = columns or spark_df.columns
    left = rows_of(spark_df.toPandas(), columns)
    right = rows_of(duckdb_result(sql, location), columns)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
