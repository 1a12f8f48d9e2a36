"""Import rules on small hand-built rows, odd cases included.

All post texts, authors and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from topiq.operators import contents
from topiq.sources import config as cfg

POST_COLS = ("project_id string, import_id string, line_no bigint, original_id string, "
             "text string, author string, posted_at string, lang string, imported_at timestamp")
ATT_COLS = "attachment_id bigint, import_id string, project_id string, params string, created_at timestamp"


def _params(pattern="dd/MM/yyyy HH:mm", orig="original_id"):
    return json.dumps({"format": {"encoding": "UTF-8", "delimiter": ";", "quote": '"',
                                  "escape": '"', "quoteEscape": '"'},
                       "mapping": [{"type": "text", "input": "text"},
                                   {"type": "text", "input": orig},
                                   {"type": "text", "input": "author"},
                                   {"type": "date", "input": "posted_at", "format": pattern},
                                   {"type": "text", "input": "lang"}]})


T0 = dt.datetime(2024, 5, 1, 10, 0)


def _attachments(spark):
    rows = [
        (1, "imp_a", "p1", _params("dd/MM/yyyy hh:mm"), T0),
        (2, "imp_a", "p1", _params("yyyy-MM-dd HH:mm:ss"), T0 - dt.timedelta(days=1)),
        (3, "imp_b", "p1", _params(orig=""), T0),
        (4, "imp_c", "p2", _params()[:40], T0),                 # truncated JSON
        (5, "imp_d", "p2", _params("yyyy-MM-dd HH:mm:ss"), T0),
        (6, "imp_d", "p2", _params("dd/MM/yyyy HH:mm"), T0),     # same time, larger id wins
    ]
    return spark.createDataFrame(rows, ATT_COLS)


def _posts(spark):
    e = "\U0001F600"
    rows = [
        ("p1", "imp_a", 1, "11", "x" * 3072, "Ann", "17/05/2024 17:30", "fr", T0),
        ("p1", "imp_a", 2, "", "y" * 3073, " ann", "31/02/2024 10:00", "FR ", T0),
        ("p1", "imp_a", 2, "", "y" * 3073, " ann", "31/02/2024 10:00", "FR ", T0),
        ("p1", "imp_a", 3, None, e * 3072 + "é", None, None, None, T0),
        ("p1", "imp_a", 4, "14", None, "bob", "", "en", T0),
        ("p1", "imp_a", 5, "15", "", "bob", "n/a", "en", T0),
        ("p1", "imp_a", 6, "16", "   ", "bob", "7/5/2024 10:55", "en", T0),
        ("p1", "imp_b", 1, "21", "bonjour", "cyd", "01/03/2024 08:00", "fr", T0),
        ("p2", "imp_c", 1, "31", "hola", "dee", "01/03/2024 08:00", "es", T0),
        ("p2", "imp_d", 1, "41", "hallo", "eve", "01/03/2024 08:00", "de", T0),
    ]
    return spark.createDataFrame(rows, POST_COLS)


def test_config_resolution(spark):
    c = {r["import_id"]: r for r in cfg.resolve_import_config(_attachments(spark)).collect()}
    assert c["imp_a"]["attachment_id"] == 1 and c["imp_a"]["date_pattern"] == "dd/MM/yyyy hh:mm"
    assert c["imp_b"]["original_id_column"] is None
    assert c["imp_c"]["attachment_id"] is None and c["imp_c"]["project_id"] == "p2"
    assert c["imp_c"]["delimiter"] is None and c["imp_c"]["n_dimensions"] is None
    assert c["imp_d"]["attachment_id"] == 6
    assert c["imp_a"]["n_dimensions"] == 3


def test_chunks_and_dimensions(spark):
    config = cfg.resolve_import_config(_attachments(spark))
    rows = contents.content_chunks(_posts(spark), config).collect()
    by = {(r["content_group"], r["line_no"], r["line"]): r for r in rows}
    # exactly 3072 code points -> one chunk; 3073 -> two; emoji count as one
    assert [k for k in by if k[:2] == ("imp_a", 1)] == [("imp_a", 1, 0)]
    assert len(by[("imp_a", 2, 1)]["content"]) == 1
    assert len(by[("imp_a", 3, 0)]["content"]) == 3072 and by[("imp_a", 3, 1)]["content"] == "é"
    # null and '' give no chunk, white space does
    assert ("imp_a", 4, 0) not in by and ("imp_a", 5, 0) not in by
    assert by[("imp_a", 6, 0)]["content"] == "   "
    # hh read as HH; impossible dates and non-matching text give null
    assert by[("imp_a", 1, 0)]["dim_2"] == "2024-05-17"
    assert by[("imp_a", 2, 0)]["dim_2"] is None and by[("imp_a", 6, 0)]["dim_2"] is None
    # values kept exactly as given; original id '' kept, unmapped -> line number
    assert by[("imp_a", 2, 0)]["dim_1"] == " ann" and by[("imp_a", 2, 0)]["dim_3"] == "FR "
    assert by[("imp_a", 2, 0)]["original_id"] == ""
    assert by[("imp_b", 1, 0)]["original_id"] == "1"
    # no valid configuration -> no rows
    assert not any(k[0] == "imp_c" for k in by)
    # repeated line counted once
    assert sum(1 for k in by if k[:2] == ("imp_a", 2)) == 2
    texts = {}
    for (g, n, line), r in sorted(by.items()):
        texts.setdefault((g, n), []).append(r["content"])
    assert "".join(texts[("imp_a", 3)]) == "\U0001F600" * 3072 + "é"


def test_post_dates_and_quality(spark):
    config = cfg.resolve_import_config(_attachments(spark))
    st = {(r["import_id"], r["line_no"]): r["status"]
          for r in contents.post_dates(_posts(spark), config).collect()}
    assert st[("imp_a", 1)] == "ok" and st[("imp_a", 2)] == "invalid"
    assert st[("imp_a", 3)] == "null" and st[("imp_a", 4)] == "null"
    assert st[("imp_a", 6)] == "invalid" and st[("imp_c", 1)] == "no_config"
    q = {r["import_id"]: r for r in contents.quality_report(_posts(spark), config).collect()}
    a = q["imp_a"]
    assert (a["rows"], a["lines"], a["repeats"], a["no_text"]) == (7, 6, 1, 2)
    assert a["chunks"] == 1 + 2 + 2 + 1
    assert a["date_ok"] + a["date_null"] + a["date_invalid"] + a["date_no_config"] == a["lines"]
    assert q["imp_c"]["config_ok"] is False and q["imp_c"]["date_ok"] == 0


def test_dimension_values_count_chunks(spark):
    config = cfg.resolve_import_config(_attachments(spark))
    dv = contents.dimension_values(contents.content_chunks(_posts(spark), config)).collect()
    d = {(r["content_group"], r["dimension"], r["value"]): r for r in dv}
    assert d[("imp_a", 1, " ann")]["count"] == 2          # one post cut into two chunks
    assert ("imp_a", 1, "Ann") in d and ("imp_a", 1, "ann") not in d
    import hashlib
    assert d[("imp_a", 3, "fr")]["dimension_id"] == hashlib.sha1(b"fr").hexdigest()


def test_project_config_fold(spark):
    rows = [(1, "p", "a", None, None, "1"), (2, "p", "a", None, None, "deux"),
            (3, "p", "lst", None, None, "[]"), (4, "p", "lst", "term", 1, "b"),
            (5, "p", "lst", "term", 0, "a"), (6, "p", "only", "k", 0, "x"),
            (7, "p", " A", None, None, "null")]
    df = spark.createDataFrame(rows, "param_id bigint, project_id string, parameter string, "
                                     "key string, idx int, value string")
    out = {r["parameter"]: r for r in cfg.project_config(df).collect()}
    assert out["a"]["value"] == "deux" and out["a"]["value_is_json"] is False
    assert [i["value"] for i in out["lst"]["items"]] == ["a", "b"]
    assert out["lst"]["value"] == "[]" and out["lst"]["value_is_json"] is True
    assert out["only"]["value"] is None and out["only"]["value_is_json"] is None
    assert out["a"]["items"] == [] and out[" A"]["value_is_json"] is True


def test_short_mappings_leave_columns_null(spark):
    mappings = {"one": [{"type": "text", "input": "text"}],
                "two": [{"type": "text", "input": "text"}, {"type": "id", "input": "original_id"}]}
    rows = [(i, name, "p", json.dumps({"format": {"delimiter": ";"}, "mapping": mapping}),
             dt.datetime(2024, 1, 1)) for i, (name, mapping) in enumerate(mappings.items())]
    found = {r.import_id: r for r in cfg.resolve_import_config(spark.createDataFrame(
        rows, "attachment_id long, import_id string, project_id string, params string, "
              "created_at timestamp")).collect()}
    assert found["one"].text_column == "text" and found["one"].original_id_column is None
    assert found["two"].original_id_column == "original_id"


def test_only_whole_json_texts_count_as_json(spark):
    values = {"5": True, "[1, 2]": True, "null": True, "5 abc": False, "[] x": False, "1,2": False,
              "": False, "deux": False}
    rows = [(i, "p", value, None, None, value) for i, value in enumerate(values)]
    found = cfg.project_config(spark.createDataFrame(
        rows, "param_id long, project_id string, parameter string, key string, idx int, "
              "value string")).collect()
    assert {r.parameter: r.value_is_json for r in found} == values


def test_every_mapped_dimension_and_any_column_name_is_read(spark):
    # made-up export with its own column names and five dimensions
    names = ["body", "ref", "who", "when", "tongue", "city", "device"]
    mapping = [{"type": "date" if n == "when" else "text", "input": n, "format": "yyyy-MM-dd"}
               for n in names]
    params = json.dumps({"format": {"delimiter": ","}, "mapping": mapping})
    lost = json.dumps({"format": {"delimiter": ","}, "mapping": [{"type": "text", "input": "none"}]})
    config = cfg.resolve_import_config(spark.createDataFrame(
        [(1, "imp", "p", params, T0), (2, "lost", "p", lost, T0)], ATT_COLS))
    posts = spark.createDataFrame(
        [("p", i, 1, "hello", "r1", "ann", "2024-05-01", "en", "Rome", "phone")
         for i in ("imp", "lost")],
        "project_id string, import_id string, line_no bigint, " + " string, ".join(names) + " string")
    row, = contents.content_chunks(posts, config).collect()
    assert (row["content"], row["original_id"]) == ("hello", "r1")
    assert [row[f"dim_{k}"] for k in range(1, 6)] == ["ann", "2024-05-01", "en", "Rome", "phone"]
    assert contents.dimension_values(contents.content_chunks(posts, config)).count() == 5
    assert [r["import_id"] for r in contents.unreadable_imports(posts, config).collect()] == ["lost"]
