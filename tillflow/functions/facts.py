"""Reading MLSD fact lines such as ``modify=20240301003000;perm=adfr;size=48213;type=file;``.

Facts are ``name=value`` pairs separated by ``;`` in any order; names ignore
case and values are kept as written. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder time and size for listings that give names only.
NAMES_ONLY_TIME = "2020-01-01 20:00:00"
NAMES_ONLY_SIZE = -1


def fact_pairs(facts: Column) -> Column:
    """Array of (k lower-cased, v) structs; a part without '=' has a NULL value."""
    parts = F.filter(F.split(facts, ";"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.lower(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("v")))


def fact(facts: Column, name: str) -> Column:
    """Value of the first fact called ``name`` (any case), or NULL."""
    return F.get(F.filter(fact_pairs(facts), lambda x: x["k"] == name.lower()), 0)["v"]


def fact_sql(name: str, facts: str = "facts") -> str:
    """The same fact lookup as :func:`fact` as DuckDB SQL text, for reference queries."""
    parts = f"list_filter(string_split({facts}, ';'), lambda p: p <> '')"
    pairs = (f"list_transform({parts}, lambda p: {{'k': lower(split_part(p, '=', 1)), "
             f"'v': CASE WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1) END}})")
    return f"list_filter({pairs}, lambda x: x.k = '{name.lower()}')[1].v"


def modify_time_sql(facts: str = "facts", keep_fraction: bool = False) -> str:
    """:func:`modify_time` as DuckDB SQL text, for reference queries."""
    v = fact_sql("modify", facts)
    stamp = f"try_strptime(substr({v}, 1, 14), '%Y%m%d%H%M%S')"
    if keep_fraction:
        micros = f"rpad(substr(regexp_extract({v}, '\\.([0-9]+)$', 1), 1, 6), 6, '0')"
        stamp = f"{stamp} + to_microseconds(CAST({micros} AS BIGINT))"
    return f"CASE WHEN regexp_matches({v}, '^[0-9]{{14}}(\\.[0-9]+)?$') THEN {stamp} END"


def is_file(facts: Column) -> Column:
    return F.lower(fact(facts, "type")) == "file"


def size_fact(facts: Column) -> Column:
    return fact(facts, "size").try_cast("bigint")


def _stamp(value: Column, keep_fraction: bool) -> Column:
    digits = F.regexp_extract(value, r"^([0-9]{14})(\.[0-9]+)?$", 1)
    frac = F.substring(F.regexp_extract(value, r"^[0-9]{14}\.([0-9]+)$", 1), 1, 6)
    text = F.concat(
        F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2), F.lit("-"),
        F.substring(digits, 7, 2), F.lit(" "), F.substring(digits, 9, 2), F.lit(":"),
        F.substring(digits, 11, 2), F.lit(":"), F.substring(digits, 13, 2))
    if keep_fraction:
        text = F.concat(text, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    return F.when(digits != "", text.try_cast("timestamp_ntz"))


def modify_time(facts: Column, keep_fraction: bool = False) -> Column:
    """The modify fact 'yyyyMMddHHmmss[.f]' as a local timestamp; fractions kept on request."""
    return _stamp(fact(facts, "modify"), keep_fraction)
