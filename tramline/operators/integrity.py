"""Data quality: the declared constraints as bulk checks.

A violation is ``(table_name, rule, row_key)``. ``row_key`` is the row's key
columns as text joined by ``|`` (a NULL part as empty text). Only a FALSE
test is a violation: NULL passes every rule except not-null rules.

All single-row rules of a table (not-null, length, pattern, domain, range,
period, not-in-future) are evaluated in one pass over the table as an array
of failed rules per row.

Keys and links of all tables are checked together by ``audit``: every row
states its own key and the keys it points at, and one aggregation over these
statements finds the keys that several rows hold and those that are pointed at
but held by none. Keys are counted before the shuffle, so a parent that most
rows point at costs each task one row. Only the dangling keys, usually few,
are then looked up among the rows that may hold them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import union_all
from ..session import materialize
from ..sources.registers import REGISTERS, stored_columns
from ..sources.schemas import TABLES, Link, Table
from ..sources.tables import Tables

# Rule kinds in the order a row's first failure is reported.
COLUMNS, PRIMARY_KEY, FOREIGN_KEYS, PATTERNS, DOMAINS, RANGES, PERIODS, NOT_FUTURE = range(8)
SINGLE_ROW_KINDS = (COLUMNS, PATTERNS, DOMAINS, RANGES, PERIODS, NOT_FUTURE)
AUDIT_KINDS = (COLUMNS, PRIMARY_KEY, FOREIGN_KEYS, PATTERNS, DOMAINS, RANGES)

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def row_key(table: Table) -> Column:
    """The row's key columns as text joined by '|', a NULL part as ''."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in table.key]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def row_key_sql(table: Table) -> str:
    """``row_key`` as SQL text."""
    parts = [f"coalesce(CAST(`{k}` AS STRING), '')" for k in table.key]
    return parts[0] if len(parts) == 1 else f"concat_ws('|', {', '.join(parts)})"


@dataclass(frozen=True)
class _Rule:
    kind: int
    name: str
    failed: str
    value: str


def _q(name: str) -> str:
    return f"`{name}`"


def _as_text(name: str) -> str:
    return f"CAST({_q(name)} AS STRING)"


def _single_row_rules(t: Table, kinds: tuple[int, ...], as_of: datetime | None) -> list[_Rule]:
    """The single-row rules of a table as SQL conditions (true = violated) and offending values.

    They are written as SQL text so that a table's whole rule set becomes one
    expression, parsed once on the JVM side.
    """
    rules: list[_Rule] = []
    if COLUMNS in kinds:
        for c in t.columns:
            if c.not_null:
                rules.append(_Rule(COLUMNS, f"not_null:{c.name}", f"{_q(c.name)} IS NULL", "CAST(NULL AS STRING)"))
        for c in t.columns:
            if c.max_len is not None:
                rules.append(_Rule(COLUMNS, f"length:{c.name}", f"char_length({_q(c.name)}) > {c.max_len}",
                                   _as_text(c.name)))
    if PATTERNS in kinds:
        for col, pattern in t.patterns.items():
            rules.append(_Rule(PATTERNS, f"pattern:{col}", f"NOT ({_q(col)} RLIKE r'{pattern}')", _as_text(col)))
    if DOMAINS in kinds:
        for col, values in t.domains.items():
            listed = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
            rules.append(_Rule(DOMAINS, f"domain:{col}", f"{_q(col)} NOT IN ({listed})", _as_text(col)))
    if RANGES in kinds:
        for col, (lo, lo_inc, hi, hi_inc) in t.ranges.items():
            bad = f"{_q(col)} {'<' if lo_inc else '<='} {lo}"
            if hi is not None:
                bad += f" OR {_q(col)} {'>' if hi_inc else '>='} {hi}"
            rules.append(_Rule(RANGES, f"range:{col}", bad, _as_text(col)))
    if PERIODS in kinds:
        for start, end in t.periods:
            rules.append(_Rule(PERIODS, f"period:{start}", f"{_q(start)} > {_q(end)}",
                               f"concat_ws('|', {_as_text(start)}, {_as_text(end)})"))
    if NOT_FUTURE in kinds and as_of is not None:
        for col in t.not_future:
            rules.append(_Rule(NOT_FUTURE, f"not_future:{col}", f"{_q(col)} > DATE'{as_of.date().isoformat()}'",
                               _as_text(col)))
    rules.sort(key=lambda r: (r.kind, r.name))
    return rules


def _failed_rules(t: Table, kinds: tuple[int, ...], as_of: datetime | None) -> Column | None:
    """array<struct<kind, rule, value>> of the single-row rules a row fails, in report order."""
    rules = _single_row_rules(t, kinds, as_of)
    if not rules:
        return None
    items = [f"CASE WHEN coalesce({r.failed}, false) THEN named_struct('kind', {r.kind}, 'rule', '{r.name}', "
             f"'value', {r.value}) END" for r in rules]
    return F.expr(f"filter(array({', '.join(items)}), x -> x IS NOT NULL)")


def single_row_violations(db: Tables, table_names, kinds: tuple[int, ...],
                          as_of: datetime | None = None) -> DataFrame | None:
    """(table_name, kind, rule, row_key, value) for every failed single-row rule."""
    parts = []
    for name in table_names:
        t = TABLES[name]
        failed = _failed_rules(t, kinds, as_of)
        if failed is None:
            continue
        parts.append(db[name].select(F.lit(name).alias("table_name"), row_key(t).alias("row_key"),
                                     F.explode(failed).alias("f"))
                     .select("table_name", "f.kind", "f.rule", "row_key", "f.value"))
    return _union(parts)


_union = union_all


def _empty(db: Tables, columns: list[str], types: list[str]) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in zip(columns, types))
    return db.spark.createDataFrame([], schema)


def _pick(df: DataFrame | None, kind: int, cols: list[str], db: Tables, types: list[str]) -> DataFrame:
    if df is None:
        return _empty(db, cols, types)
    return df.filter(F.col("kind") == kind).select(*cols).distinct()


def check_columns(db: Tables, table_names) -> DataFrame:
    """NULLs in not-null columns and strings longer than their declared maximum."""
    v = single_row_violations(db, table_names, (COLUMNS,))
    return _pick(v, COLUMNS, VIOLATION_COLUMNS, db, ["string"] * 3)


def check_patterns(db: Tables, table_names) -> DataFrame:
    v = single_row_violations(db, table_names, (PATTERNS,))
    return _pick(v, PATTERNS, VIOLATION_COLUMNS + ["value"], db, ["string"] * 4)


def check_domains(db: Tables, table_names) -> DataFrame:
    v = single_row_violations(db, table_names, (DOMAINS,))
    return _pick(v, DOMAINS, VIOLATION_COLUMNS + ["value"], db, ["string"] * 4)


def check_ranges(db: Tables, table_names) -> DataFrame:
    v = single_row_violations(db, table_names, (RANGES,))
    return _pick(v, RANGES, VIOLATION_COLUMNS + ["value"], db, ["string"] * 4)


def check_periods(db: Tables, table_names) -> DataFrame:
    """Rows whose start date or time lies after their end."""
    v = single_row_violations(db, table_names, (PERIODS,))
    return _pick(v, PERIODS, VIOLATION_COLUMNS + ["value"], db, ["string"] * 4)


def check_not_future(db: Tables, table_names, as_of: datetime) -> DataFrame:
    """Hire, birth and registration dates later than the as-of date."""
    v = single_row_violations(db, table_names, (NOT_FUTURE,), as_of)
    return _pick(v, NOT_FUTURE, VIOLATION_COLUMNS + ["value"], db, ["string"] * 4)


def check_primary_keys(db: Tables, table_names) -> DataFrame:
    """Key values held by two or more rows (whole repeated rows included).

    All tables' keys are counted in a single aggregation: each row
    contributes (table, key parts as text, NULL kept as NULL), so one shuffle
    serves every table and partial aggregation collapses repeats early. Only
    repeated keys are written out as ``row_key``.
    """
    parts = []
    for name in table_names:
        t = TABLES[name]
        k = [F.col(c).cast("string") for c in t.key] + [F.lit(None).cast("string")] * (2 - len(t.key))
        parts.append(db[name].select(F.lit(name).alias("table_name"), k[0].alias("k1"), k[1].alias("k2")))
    if not parts:
        return _empty(db, VIOLATION_COLUMNS + ["rows"], ["string"] * 3 + ["bigint"])
    first, second = (F.coalesce(k, F.lit("")) for k in ("k1", "k2"))
    in_two_parts = F.col("table_name").isin([n for n in table_names if len(TABLES[n].key) > 1])
    return (_union(parts).groupBy("table_name", "k1", "k2")
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select("table_name", F.lit("primary_key").alias("rule"),
                    F.when(in_two_parts, F.concat_ws("|", first, second)).otherwise(first).alias("row_key"),
                    F.col("rows").cast("long").alias("rows")))


def _derived_shape(db: Tables, child: str, link: Link) -> bool:
    # Without a shape register, the shapes are the ones that have points.
    return link.parent == "shape" and child != "shape_point" and not db.has("shape") and db.has("shape_point")


def _parent_keys(db: Tables, child: str, link: Link) -> DataFrame | None:
    """Key values of a link's parent, or None when the parent register is not available."""
    if db.has(link.parent):
        return db[link.parent].select(*[F.col(p).alias(c) for p, c in zip(link.parent_columns, link.columns)])
    if _derived_shape(db, child, link):
        return db.shape_point.select(F.col("shape_id").alias(link.columns[0]))
    return None


def checked_links(db: Tables, table_names) -> list[tuple[str, Link]]:
    return [(name, link) for name in table_names for link in TABLES[name].links
            if db.has(link.parent) or _derived_shape(db, name, link)]


class _Stored(NamedTuple):
    """Rows as they are stored, and the tables they belong to: declared column -> stored column of each.

    Where ``by_kind`` is set, the rows of a table are those of its ``kind``.
    """

    rows: DataFrame
    tables: dict[str, dict[str, str]]
    by_kind: bool


def _stored_tables(db: Tables, names: list[str]) -> list[_Stored]:
    """The tables in as few reads as possible: registers that share a file are read together."""
    parts, files = [], {}
    for name in names:
        if name in REGISTERS and not db.supplied(name):
            files.setdefault(REGISTERS[name].file, []).append(name)
        else:
            parts.append(_Stored(db[name], {name: {c: c for c in db[name].columns}}, False))
    return parts + [_Stored(db.file(file), {n: stored_columns(n, db.file(file)) for n in kinds}, True)
                    for file, kinds in files.items()]


def _statements(stored: _Stored, of_table) -> DataFrame:
    """Explode the SQL structs that ``of_table`` gives for each table; NULL ones are left out."""
    arrays = {}
    for name, columns in stored.tables.items():
        items = of_table(TABLES[name], columns)
        if items:
            text = re.sub("`([a-z_]+)`", lambda m: f"`{columns[m[1]]}`", ", ".join(items))
            arrays[name] = f"filter(array({text}), x -> x IS NOT NULL)"
    if not arrays:
        return None
    if stored.by_kind:
        cases = " ".join(f"WHEN '{name}' THEN {array}" for name, array in arrays.items())
        return stored.rows.select(F.expr(f"inline(CASE kind {cases} END)"))
    return stored.rows.select(F.expr(f"inline({next(iter(arrays.values()))})"))


def _keys(columns) -> str:
    """One or two key columns as the text fields k1 and k2 of a struct."""
    first, second = [_as_text(c) for c in columns] if len(columns) > 1 else (_as_text(columns[0]), "''")
    return f"'k1', {first}, 'k2', {second}"


def audit(db: Tables, table_names, kinds: tuple[int, ...] = (), links=(), as_of: datetime | None = None) -> DataFrame:
    """Violations of single-row rules, of keys (``PRIMARY_KEY`` among ``kinds``) and of links, once each.

    Rules and keys are those of ``table_names``; ``links`` are (child table, link) pairs. Links with a NULL part are
    not checked, and key values compare as text. Every file is read once, and once more if its rows have links.
    """
    parents = {link.parent for _, link in links}
    names = list(dict.fromkeys([*table_names, *(c for c, _ in links),
                                *("shape_point" if p == "shape" and not db.has(p) else p for p in parents)]))
    stored = _stored_tables(db, names)

    def present(link: Link) -> str:
        return " AND ".join(f"`{c}` IS NOT NULL" for c in link.columns)

    def facts(t: Table, columns: dict[str, str]) -> list[str]:
        found = []
        if t.name in table_names:
            for rule in _single_row_rules(t, kinds, as_of):
                if set(re.findall("`([a-z_]+)`", rule.failed)) <= set(columns):
                    found.append(f"CASE WHEN {rule.failed} THEN named_struct('subject', '{t.name}', 'rule', '{rule.name}', "
                                 f"{_keys(t.key)}, 'holders', 0) END")
        held = [(t.name, t.key)] if t.name in parents or (t.name in table_names and PRIMARY_KEY in kinds) else []
        if t.name == "shape_point" and "shape" in parents and not db.has("shape"):
            held.append(("shape", ("shape_id",)))  # without a register of shapes, those with points exist
        found += [f"named_struct('subject', '{name}', 'rule', CAST(NULL AS STRING), {_keys(key)}, 'holders', 1)" for name, key in held]
        return found + [f"CASE WHEN {present(link)} THEN named_struct('subject', '{link.parent}', 'rule', CAST(NULL AS STRING), "
                        f"{_keys(link.columns)}, 'holders', 0) END" for child, link in links if child == t.name]

    def referrers(t: Table, columns: dict[str, str]) -> list[str]:
        key = row_key_sql(t)
        return [f"CASE WHEN {present(link)} THEN named_struct('subject', '{link.parent}', {_keys(link.columns)}, "
                f"'table_name', '{t.name}', 'rule', 'fk:{link.columns[0]}', 'row_key', {key}) END"
                for child, link in links if child == t.name]

    parts = [x for x in (_statements(s, facts) for s in stored) if x is not None]
    if not parts:
        return _empty(db, VIOLATION_COLUMNS, ["string"] * 3)
    judged = materialize(union_all(parts).groupBy("subject", "rule", "k1", "k2").agg(F.sum("holders").alias("holders"))
                         .filter("rule IS NOT NULL OR holders <> 1"))
    first, second = (F.coalesce(k, F.lit("")) for k in ("k1", "k2"))
    in_two_parts = F.col("subject").isin([n for n in names if len(TABLES[n].key) > 1])
    own = judged.filter(F.col("rule").isNotNull() | ((F.col("holders") > 1) & F.col("subject").isin(list(table_names))
                                                     & F.lit(PRIMARY_KEY in kinds)))
    found = [own.select(F.col("subject").alias("table_name"), F.coalesce("rule", F.lit("primary_key")).alias("rule"),
                        F.when(in_two_parts, F.concat_ws("|", first, second)).otherwise(first).alias("row_key"))]
    dangling = judged.filter("rule IS NULL AND holders = 0").select("subject", "k1", "k2")
    pointing = union_all([x for x in (_statements(s, referrers) for s in stored) if x is not None])
    if pointing is not None:
        found.append(pointing.join(dangling, ["subject", "k1", "k2"], "left_semi").select(*VIOLATION_COLUMNS))
    return union_all(found).distinct()


def check_foreign_keys(db: Tables, table_names) -> DataFrame:
    """Rows whose links point at nothing, over every link whose parent is available."""
    return audit(db, (), links=checked_links(db, table_names))


def validate(db: Tables, table_names) -> DataFrame:
    """Every violation of columns, keys, links, patterns, domains and ranges, once each."""
    return audit(db, table_names, AUDIT_KINDS, checked_links(db, table_names))


def validate_registers(db: Tables, as_of: datetime) -> DataFrame:
    """Every violation in the registers, and of every link from or to one."""
    registers = [name for name in REGISTERS if db.has(name)]
    tables = [name for name in TABLES if db.has(name)]
    links = [(child, link) for child, link in checked_links(db, tables) if child in registers or link.parent in registers]
    return audit(db, registers, AUDIT_KINDS + (PERIODS, NOT_FUTURE), links, as_of)


def first_failures(db: Tables, table_name: str, distinct: DataFrame, src: DataFrame) -> DataFrame:
    """``distinct`` with the first rule that each row fails (kind, rule) in ``_first``, NULL if none.

    ``distinct`` holds the different rows of ``src``, dealt by key, and whether
    their key clashes in ``_pk``. Links are looked up on keys and link columns
    alone, and only the dangling ones go to the rows, so no whole row is moved.
    """
    t = TABLES[table_name]
    failed = _failed_rules(t, (COLUMNS, PATTERNS, DOMAINS, RANGES), None)
    single = (F.transform(failed, lambda x: F.struct(x["kind"], x["rule"])) if failed is not None
              else F.array().cast("array<struct<kind:int,rule:string>>"))
    checked = distinct.withColumn("_single", single)
    extra = [F.when(F.col("_pk"), F.struct(F.lit(PRIMARY_KEY).alias("kind"), F.lit("primary_key").alias("rule")))]
    dangling, own = [], []
    for child, link in checked_links(db, [table_name]):
        lcols = list(link.columns)
        target = F.struct(F.lit(f"fk:{lcols[0]}").alias("rule"), F.to_json(F.struct(*lcols)).alias("target"))
        linked = src.select(*dict.fromkeys([*t.key, *lcols])).filter(reduce(and_, [F.col(c).isNotNull() for c in lcols]))
        dangling.append(linked.join(_parent_keys(db, child, link), lcols, "left_anti").select(*t.key, target.alias("_link")))
        own.append(target)
    if dangling:
        # Different rows can share a key, so a row takes only those dangling links that it holds itself.
        links = union_all(dangling).groupBy(*t.key).agg(F.collect_set("_link").alias("_links"))
        checked = checked.join(links, list(t.key), "left")
        rule = F.when(F.col("_links").isNotNull(), F.array_min(F.array_intersect("_links", F.array(*own)))["rule"])
        extra.append(F.when(rule.isNotNull(), F.struct(F.lit(FOREIGN_KEYS).alias("kind"), rule.alias("rule"))))
    all_failed = F.array_union(F.col("_single"), F.filter(F.array(*extra), lambda x: x.isNotNull()))
    return checked.withColumn("_first", F.array_min(all_failed)).drop("_single", "_links")


def quarantine(db: Tables, table_name: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into (clean rows, quarantined rows with a reason).

    Whole repeated rows keep one copy; each extra copy is quarantined as
    ``duplicate_row``. Every remaining row is quarantined with the first rule
    it fails, taking kinds in the order columns, primary key, foreign keys,
    patterns, domains, ranges and rule names in ascending order within a kind.
    Clean plus quarantined rows equal the input rows.

    The quarantine has columns table_name, row_key, reason and also keeps the
    row's own columns under ``row`` for callers that need them.
    """
    t = TABLES[table_name]
    src = db[table_name] if rows is None else rows
    cols = t.column_names
    key_present = reduce(and_, [F.col(c).isNotNull() for c in t.key])
    # Whole rows are shuffled once, by key; copies, clashes and dangling links then meet there.
    distinct = src.repartition(*t.key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    clash = key_present & (F.count(F.lit(1)).over(Window.partitionBy(*t.key)) > 1)
    # Judged once: the clean rows, the quarantined rows and the extra copies all come from it.
    judged = materialize(first_failures(db, table_name, distinct.withColumn("_pk", clash), src))
    key = row_key(t).alias("row_key")
    clean = judged.filter(F.col("_first").isNull()).select(*cols)
    bad = judged.filter(F.col("_first").isNotNull()).select(
        F.lit(table_name).alias("table_name"), key, F.col("_first.rule").alias("reason"),
        F.struct(*cols).alias("row"))
    copies = judged.filter(F.col("_copies") > 1).select(
        F.lit(table_name).alias("table_name"), key, F.lit("duplicate_row").alias("reason"),
        F.struct(*cols).alias("row"), F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy")).drop("_copy")
    return clean, bad.unionByName(copies)
