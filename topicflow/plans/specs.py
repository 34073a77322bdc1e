"""Job specs: YAML descriptions of a load, validated and then run as a streaming job.

A spec names a ``source`` topic, ``process.steps`` (applied in order) and ``process.fields`` (one
tree that declares both the JSON schema and the output columns), and a ``sink`` table; a sink with
``keys`` (and optionally ``order_by``) is kept as a keyed table, otherwise rows are appended.

Steps, each replacing the row:

* ``select_expr`` (``value``): one SQL expression, every Spark scalar function available
* ``from_json`` (``from_value``, ``to_value``): parse a text column against the field tree
* ``select_column`` (``value``): keep one column or dotted path
* ``explode_column`` (``value``): one row per element of a list column
* ``select_columns`` (``value``): emit every leaf under the path prefix, converted and aliased

Leaves are decoded as text and converted by their declared type: ``timestamp`` by the event-time
rule, ``double``/``float`` from numbers or numeric text, other scalars by ``try_cast``. A missing,
null or empty ``to_type`` means no conversion beyond ``from_type``.

Run a stored spec as its own job::

    python -m topicflow.plans.specs --tables /path/to/tables --spec telemetry_readings
"""

from __future__ import annotations

import argparse
import posixpath
import re
from dataclasses import dataclass

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions.messages import with_parsed
from topicflow.functions.numbers import to_double
from topicflow.functions.timestamps import to_instant
from topicflow.plans.changes import CHANGE_EVENTS_SQL, voltage_sql
from topicflow.plans.common import TOPIC_TABLES, read_table_df, topic_source
from topicflow.plans.status import instant_sql
from topicflow.plans.telemetry import LIST_TELEMETRY_LOAD_SQL
from topicflow.sources.topics import MESSAGE_SCHEMA, TopicSource
from topicflow.streaming.jobs import capped, run_append_job
from topicflow.streaming.paths import checkpoint_path, job_folder
from topicflow.streaming.sinks import TableSink, await_all, fan_out, print_batch, start_foreach_batch

STEPS = ("select_expr", "from_json", "select_column", "explode_column", "select_columns")
CONTAINER_TYPES = ("object", "array", "list")
# Spark SQL scalar type names a spec may declare.
SCALAR_TYPES = (
    "string", "varchar", "char", "binary", "boolean",
    "byte", "tinyint", "short", "smallint", "int", "integer", "long", "bigint",
    "float", "real", "double", "decimal", "numeric", "dec",
    "date", "timestamp", "timestamp_ntz", "timestamp_ltz",
)
# Reasons a spec is rejected, in the order they are checked.
REASONS = ("parse_error", "unknown_step", "unknown_type", "missing_column", "duplicate_alias")


class SpecError(ValueError):
    """A spec that must not run; ``reason`` is one of ``REASONS``."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason
        self.detail = detail


@dataclass
class Leaf:
    path: tuple[str, ...]
    alias: str
    from_type: str
    to_type: str | None


def _known_type(name) -> bool:
    if not isinstance(name, str):
        return False
    base = name.strip().lower().split("(")[0].strip()
    return base in SCALAR_TYPES or base in CONTAINER_TYPES


def load_spec(text: str) -> dict:
    """Parse spec text; a YAML error or a non-mapping is a ``parse_error``."""
    try:
        spec = yaml.safe_load(text)
    except yaml.YAMLError as e:
        raise SpecError("parse_error", str(e).splitlines()[0]) from None
    if not isinstance(spec, dict) or not isinstance(spec.get("process"), dict):
        raise SpecError("parse_error", "a spec is a mapping with a process section")
    return spec


def _nodes(fields) -> list[dict]:
    return [f for f in (fields or []) if isinstance(f, dict)]


def _children(node: dict) -> list[dict]:
    return _nodes(node.get("fields") if node.get("fields") is not None else node.get("items"))


def _walk_types(fields) -> list:
    types = []
    for node in _nodes(fields):
        types.append(node.get("from_type"))
        if node.get("to_type") not in (None, ""):
            types.append(node.get("to_type"))
        types += _walk_types(_children(node))
    return types


def leaves(fields, prefix: tuple[str, ...] = ()) -> list[Leaf]:
    """Depth-first leaves of the field tree with their paths below the parsed struct."""
    out = []
    for node in _nodes(fields):
        path = prefix + (str(node.get("name")),)
        kind = str(node.get("from_type", "")).lower()
        if kind in CONTAINER_TYPES:
            out += leaves(_children(node), path)
        else:
            to_type = node.get("to_type")
            out.append(Leaf(path, str(node.get("alias") or node.get("name")), kind, to_type if to_type not in ("", None) else None))
    return out


def schema_of(fields) -> T.StructType:
    """Parse schema of a field tree: scalars as text, objects as structs, lists of records."""
    out = []
    for node in _nodes(fields):
        kind = str(node.get("from_type", "")).lower()
        if kind == "object":
            dtype: T.DataType = schema_of(_children(node))
        elif kind in ("array", "list"):
            dtype = T.ArrayType(schema_of(_children(node)))
        else:
            dtype = T.StringType()
        out.append(T.StructField(str(node.get("name")), dtype, True))
    return T.StructType(out)


def convert_leaf(col: Column, leaf: Leaf) -> Column:
    """Convert a text leaf to its declared type."""
    target = (leaf.to_type or leaf.from_type or "string").lower()
    if target == "timestamp":
        return to_instant(col)
    if target in ("double", "float", "real"):
        return to_double(col).cast(target if target != "real" else "float")
    if target in ("string", "varchar", "char"):
        return col
    return col.try_cast(target)


def flatten_fields(df: DataFrame, fields, prefix: str = "", carry: tuple[str, ...] = ()) -> DataFrame:
    """One column per leaf of the field tree under ``prefix``, depth first, converted to its
    declared type and named by its alias. A list on the path yields one array per leaf."""
    base = tuple(prefix.split(".")) if prefix else ()
    cols = [convert_leaf(F.col(".".join(base + leaf.path)), leaf).alias(leaf.alias) for leaf in leaves(fields)]
    return df.select(*cols, *[F.col(c) for c in carry])


def _need(df: DataFrame, name: str, step: int) -> None:
    if not name or name.split(".")[0] not in df.columns:
        raise SpecError("missing_column", f"step {step} names {name!r}, not among {df.columns}")


def apply_spec(df: DataFrame, spec: dict, carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply the spec's steps to a message DataFrame; ``carry`` columns ride along every step."""
    process = spec["process"]
    fields = process.get("fields")
    kept = [F.col(c) for c in carry]
    for i, step in enumerate(process.get("steps") or [], start=1):
        op = step.get("operation")
        try:
            if op == "select_expr":
                df = df.select(F.expr(str(step.get("value"))), *kept)
            elif op == "from_json":
                src = str(step.get("from_value"))
                _need(df, src, i)
                df = with_parsed(df, F.col(src), schema_of(fields), str(step.get("to_value")), list(carry))
            elif op == "select_column":
                path = str(step.get("value"))
                _need(df, path, i)
                df = df.select(F.col(path).alias(path.split(".")[-1]), *kept)
            elif op == "explode_column":
                name = str(step.get("value"))
                _need(df, name, i)
                others = [F.col(c) for c in df.columns if c != name]
                df = df.select(*others, F.explode(name).alias(name))
            elif op == "select_columns":
                prefix = str(step.get("value") or "")
                if prefix:
                    _need(df, prefix, i)
                df = flatten_fields(df, fields, prefix, carry)
            else:
                raise SpecError("unknown_step", f"step {i}: {op!r}")
            df.schema  # resolve now so that a bad reference fails at this step
        except AnalysisException as e:
            raise SpecError("missing_column", f"step {i} ({op}): {str(e).splitlines()[0]}") from None
    return df


def validate(spark: SparkSession, text: str) -> dict:
    """Check a spec without running it; raise ``SpecError`` with the first failing check."""
    spec = load_spec(text)
    steps = spec["process"].get("steps") or []
    for i, step in enumerate(steps, start=1):
        if not isinstance(step, dict) or step.get("operation") not in STEPS:
            raise SpecError("unknown_step", f"step {i}: {step!r}")
    for t in _walk_types(spec["process"].get("fields")):
        if not _known_type(t):
            raise SpecError("unknown_type", repr(t))
    apply_spec(spark.createDataFrame([], MESSAGE_SCHEMA), spec)
    aliases = [leaf.alias for leaf in leaves(spec["process"].get("fields"))]
    dupes = sorted({a for a in aliases if aliases.count(a) > 1})
    if dupes:
        raise SpecError("duplicate_alias", ", ".join(dupes))
    return spec


def stored_specs(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(name, text) of every stored spec. Specs are job configuration read by the driver that
    plans the job; the table holds one small row per spec."""
    rows = read_table_df(spark, root, "job_specs").select("spec_name", "spec_text").collect()
    return [(r.spec_name, r.spec_text) for r in rows]


def spec_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored spec with whether it is valid and, if not, the first check it fails."""
    results = []
    for name, text in stored_specs(spark, root):
        try:
            validate(spark, text)
            results.append((name, True, None))
        except SpecError as e:
            results.append((name, False, e.reason))
    return spark.createDataFrame(results, "spec_name string, valid boolean, reason string")


def _image_paths(spec: dict) -> list[str]:
    """Dotted paths of the objects that hold leaves, as the last step sees them. Lists have none."""
    process = spec["process"]
    last = (process.get("steps") or [{}])[-1]
    if last.get("operation") != "select_columns":
        return []

    def walk(fields, path: tuple[str, ...]) -> list[str]:
        found = []
        for node in _nodes(fields):
            kind, below = str(node.get("from_type", "")).lower(), (*path, str(node.get("name")))
            if kind == "object":
                children = _children(node)
                if any(str(c.get("from_type", "")).lower() not in CONTAINER_TYPES for c in children):
                    found.append(".".join(below))
                found += walk(children, below)
        return found

    prefix = str(last.get("value") or "")
    return walk(process.get("fields"), tuple(prefix.split(".")) if prefix else ())


def spec_rows(msgs: DataFrame, spec: dict) -> DataFrame:
    """The rows that a spec makes of messages.

    Where the fields lie in objects, as a change event's after-image does, a message in which all of
    these are null gives no row. For a keyed sink, rows without a key are dropped, and ``_seq`` and
    ``_pos`` (the change's log position and the message's place) come along to break ties.
    """
    keys = list((spec.get("sink") or {}).get("keys") or [])
    carry = ("_seq", "_pos") if keys else ()
    if keys:
        lsn = F.get_json_object(F.col("value").cast("string"), "$.payload.source.lsn").try_cast("long")
        msgs = msgs.withColumns({"_seq": lsn, "_pos": F.struct("partition", "offset")})
    images = _image_paths(spec)
    steps = list(spec["process"].get("steps") or [])
    if images:
        head, tail = (dict(spec, process=dict(spec["process"], steps=part)) for part in (steps[:-1], steps[-1:]))
        parsed = apply_spec(msgs, head, carry)
        rows = apply_spec(parsed.where(" or ".join(f"{path} is not null" for path in images)), tail, carry)
    else:
        rows = apply_spec(msgs, spec, carry)
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    return rows


def spec_source(spec: dict, tables_dir: str | None = None) -> TopicSource | None:
    """The topic that a spec reads, from its brokers or, given ``tables_dir``, from the topic's dump
    there (None if there is none)."""
    source = spec.get("source") or {}
    topic = source.get("topic")
    if tables_dir is None:
        return TopicSource(topic=topic, bootstrap_servers=source.get("bootstrapServers"))
    tables = [table for table, name in TOPIC_TABLES.items() if name == topic]
    return topic_source(tables_dir, tables[0]) if tables else None


def spec_sink(spec: dict, path: str | None = None) -> TableSink:
    """The table that a spec writes, over its front-end nodes or, given ``path``, in a folder there.

    A password ``${NAME}`` stands for the environment variable NAME; any other is taken as it is.
    """
    sink = spec.get("sink") or {}
    keys = list(sink.get("keys") or [])
    order = [*(sink.get("order_by") or []), "_seq", "_pos"] if keys else []
    table = TableSink(str(sink.get("table")), path=path, keys=keys, order_by=order, hidden=order[-2:])
    if path is None:
        password = str(sink.get("password") or "")
        named = re.fullmatch(r"\$\{(\w+)\}", password)
        table.fe_nodes, table.user = sink.get("feNodes"), sink.get("user")
        if named:
            table.password_env = named[1]
        elif password:
            table.extra = {"password": password}
    return table


@dataclass
class SpecRun:
    """A started spec: its query, and how to read what its table holds."""

    query: StreamingQuery
    sink: TableSink
    schema: T.StructType


def start_spec(
    spark: SparkSession, name: str, spec: dict, tables_dir: str | None = None, show_rows: int = 0, available_now: bool = True
) -> SpecRun:
    """Start a valid spec as a streaming query.

    Each batch is computed once, written to the spec's table and, with ``show_rows``, printed to the
    console. The checkpoint lies in a folder that follows from the names of the spec and its table
    and from the source, so that a later start continues. With ``tables_dir`` the topic is read from
    its dump there, and the table is written below the shared checkpoint folder.
    """
    source = spec_source(spec, tables_dir)
    run = job_folder(spark, f"spec-{name}", source, sink=str((spec.get("sink") or {}).get("table")))
    sink = spec_sink(spec, posixpath.join(run, "table") if tables_dir is not None else None)
    schema = spec_rows(spark.createDataFrame([], MESSAGE_SCHEMA), spec).schema
    if sink.path:
        sink.files().seed(spark.createDataFrame([], schema))
    writers = [sink.write_batch, *([print_batch(name, show_rows)] if show_rows else [])]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = spec_rows(batch, spec)
        fan_out(writers)(rows, batch_id) if show_rows else sink.write_batch(rows, batch_id)

    stream = capped(spark, source, run).read_stream(spark)
    return SpecRun(start_foreach_batch(stream, write, checkpoint_path(run, "table"), available_now), sink, schema)


def run_spec(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Validate stored spec ``name`` and run it over its source topic; return the sink table.

    A keyed sink keeps the newest row per key by ``order_by``, with the change's log position as
    tie-break.
    """
    texts = dict(stored_specs(spark, root))
    if name not in texts:
        raise SpecError("parse_error", f"no stored spec named {name!r}")
    spec = validate(spark, texts[name])
    if spec_source(spec, root) is None:
        raise SpecError("parse_error", f"no topic table for source topic {spec['source'].get('topic')!r}")
    run = start_spec(spark, name, spec, root)
    await_all([run.query])
    return run.sink.read(spark, run.schema)


def run_all_specs(spark: SparkSession, root: str, show_rows: int = 5) -> DataFrame:
    """Run every valid stored spec, side by side, and report what each one has loaded.

    All specs are checked before the first one starts; one that is refused is reported with the
    reason. Every batch is also printed to the console. When a spec fails, the others are stopped and
    its error is raised; the next call continues all of them.
    """
    specs, report = {}, []
    for name, text in stored_specs(spark, root):
        try:
            specs[name] = validate(spark, text)
        except SpecError as refused:
            report.append((name, None, None, None, refused.reason))
    runs: dict[str, SpecRun] = {}
    try:
        for name, spec in specs.items():
            if spec_source(spec, root) is not None:
                runs[name] = start_spec(spark, name, spec, root, show_rows)
    except BaseException:
        for run in runs.values():
            run.query.stop()
        raise
    await_all([run.query for run in runs.values()])
    for name, spec in specs.items():
        # A topic without a dump has no messages.
        loaded = runs[name].sink.read(spark, runs[name].schema).count() if name in runs else 0
        report.append((name, (spec.get("source") or {}).get("topic"), (spec.get("sink") or {}).get("table"), loaded, None))
    return spark.createDataFrame(
        report, "spec_name string, source_topic string, sink_table string, loaded_rows long, reason string"
    )


def spec_list_load(spark: SparkSession, root: str) -> DataFrame:
    """Stored spec ``telemetry_readings``: telemetry readings appended to its sink table."""
    return run_spec(spark, root, "telemetry_readings")


def spec_cdc_load(spark: SparkSession, root: str) -> DataFrame:
    """Stored spec ``device_state``: the keyed device table kept from change events."""
    return run_spec(spark, root, "device_state")


def select_expr(spark: SparkSession, root: str, name: str = "telemetry_readings") -> DataFrame:
    """The ``select_expr`` steps of stored spec ``name`` applied to its source topic as a stream.

    Spec authors get all of Spark's scalar functions through SQL expressions; the message
    position rides along so that results can be traced back. The stream is appended to a table
    under a checkpoint, and the table is returned.
    """
    spec = validate(spark, dict(stored_specs(spark, root))[name])
    exprs = [str(s.get("value")) for s in spec["process"]["steps"] if s.get("operation") == "select_expr"]
    source = spec_source(spec, root)
    return run_append_job(spark, f"select_expr-{name}", source, lambda m: m.select("partition", "offset", *[F.expr(e) for e in exprs]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Validate and run a stored job spec.")
    parser.add_argument("--tables", required=True, help="folder holding job_specs and the topic dumps")
    parser.add_argument("--spec", required=True, help="spec_name to run")
    parser.add_argument("--live", action="store_true", help="read and write the systems that the spec names, until stopped")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spec-{args.spec}").getOrCreate()
    if args.live:
        spec = validate(spark, dict(stored_specs(spark, args.tables))[args.spec])
        await_all([start_spec(spark, args.spec, spec, show_rows=20, available_now=False).query])
    else:
        print(f"{args.spec}: {run_spec(spark, args.tables, args.spec).count()} rows")


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB, tables registered as views under their names) for the two stored specs.

SPEC_LIST_LOAD_SQL = f"""
SELECT id, device_name, "timestamp" AS reading_time, model, location, battery_voltage FROM ({LIST_TELEMETRY_LOAD_SQL})
"""

SPEC_CDC_LOAD_SQL = f"""
WITH ev AS ({CHANGE_EVENTS_SQL}),
images AS (
  SELECT json_extract_string(aft, '$.id') AS id, json_extract_string(aft, '$.device_name') AS device_name,
         {instant_sql("json_extract_string(aft, '$.timestamp')")} AS changed_at,
         json_extract_string(aft, '$.model') AS model, json_extract_string(aft, '$.location') AS location,
         {voltage_sql("json_extract_string(aft, '$.battery_voltage')")} AS battery_voltage, lsn
  FROM ev WHERE aft IS NOT NULL
)
SELECT id, device_name, changed_at, model, location, battery_voltage FROM images WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, lsn DESC NULLS LAST) = 1
"""
