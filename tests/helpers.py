"""Test helpers: run reference SQL in DuckDB over the parquet tables and compare frames."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ("invoice_lines", "courses", "course_reviews", "films", "film_ratings", "ab_observations", "embeddings")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, keys, rtol=1e-9, atol=1e-9):
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(list(keys)).reset_index(drop=True)
    want = want[got.columns].sort_values(list(keys)).reset_index(drop=True)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_numeric_dtype(g) and pd.api.types.is_numeric_dtype(w):
            gv, wv = g.astype(float).to_numpy(), w.astype(float).to_numpy()
            same_null = np.isnan(gv) == np.isnan(wv)
            assert same_null.all(), c
            ok = np.isclose(gv, wv, rtol=rtol, atol=atol) | np.isnan(gv)
            assert ok.all(), (c, got[~ok].head(), want[~ok].head())
        else:
            if pd.api.types.is_datetime64_any_dtype(g) or pd.api.types.is_datetime64_any_dtype(w):
                g, w = pd.to_datetime(g), pd.to_datetime(w)
            gs = g.astype(object).where(g.notna(), None).tolist()
            ws = w.astype(object).where(w.notna(), None).tolist()
            assert gs == ws, c
