"""Parsing functions against plain-Python reference implementations on generated text."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelflow.functions.parse import json_members, strict_double, strict_int

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
NUMBERISH = st.text(alphabet="0123456789+-.eE ,xN\taI", min_size=0, max_size=12)


def py_int(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2 ** 31) <= v < 2 ** 31 else None
    return None


def py_double(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        v = float(t)
        return v if math.isfinite(v) else None
    return None


@SETTINGS
@given(st.lists(st.one_of(NUMBERISH, st.integers(-3 * 2 ** 31, 3 * 2 ** 31).map(str)), min_size=1, max_size=40))
def test_strict_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.i, r.d) for r in df.select(strict_int("t").alias("i"), strict_double("t").alias("d")).collect()]
    assert got == [(py_int(t), py_double(t)) for t in texts]


class Literal(str):
    """A JSON number kept as the text it was written as."""


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject(token):
    raise ValueError(token)


def py_fields(line):
    """Top-level fields as text, or None when the line is not a strict JSON object."""
    try:
        obj = json.loads(line, parse_float=Literal, parse_int=Literal, parse_constant=_reject,
                         object_pairs_hook=_no_duplicates)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = None
        elif isinstance(v, Literal):
            out[k] = str(v)
        elif isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        else:
            out[k] = ("json", v)
    return out


def compact(value):
    """JSON text without spaces, numbers as written."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{compact(v)}" for k, v in value.items()) + "}"
    return str(value) if isinstance(value, Literal) else json.dumps(value, ensure_ascii=False)


scalars = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 6, 10 ** 6),
                    st.sampled_from(["0.0", "2.50", "-1.25", "10.0", "3"]).map(Literal),
                    st.text(alphabet="ab é\"\\/", max_size=5))
values = st.one_of(scalars, st.dictionaries(st.sampled_from(["id", "value"]), scalars, max_size=2))
records = st.dictionaries(st.sampled_from(["a", "b", "value", "date", "note"]), values, min_size=1, max_size=4)


def render(value):
    if isinstance(value, Literal):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{render(v)}" for k, v in value.items()) + "}"
    return json.dumps(value)


def render_record(rec):
    return "{" + ",".join(f"{json.dumps(k)}:{render(v)}" for k, v in rec.items()) + "}"


bad_lines = st.sampled_from(["{bad", '{"a":1} 2', '{"a":1}]', '{"a":1}}', '{"a":1}],[', '{"a":007}', '{"a":NaN}', '{"a":1,"a":2}', "[1,2]", '"text"', "", '{"a":1', "{'a':1}"])


def test_members_need_one_whole_object(spark):
    texts = ['{"id":"US","value":" x "}', '{"id":"US"}]junk', '{"id":"US"} junk', '{"id":"US"},{"id":"DE"}', "", None, "[]", '{"id":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_members("t")["id"]).collect()] == ["US", None, None, None, None, None, None, "1"]
