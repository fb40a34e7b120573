"""Role-based sales and operations views over the star schema, and publishing them to a persistent catalog.

A table's directory also contains superseded and uncommitted batches, so a published table references only the folders
of one commit. The DDL runs against the session's catalog and is saved as ``_catalog/<schema>/<version>.sql`` in the
warehouse. A process without access to that catalog runs the latest script first, e.g. with ``spark-sql -i``.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadledger.plans.warehouse import model
from roadledger.sources import files
from roadledger.sources.store import Snapshot

SALES_VIEW = "v_sales_deliveries"
OPERATIONS_VIEW = "v_operations_deliveries"
DEFAULT_SCHEMA = "analytics"

# Sales must not see government customers or customers of unknown type. {schema} is empty or ends in a dot.
ROLE_VIEWS = {
    SALES_VIEW: """
        SELECT full_date, customer_name, customer_type, package_weight_kg, delivery_status, revenue_per_delivery
        FROM {schema}fact_deliveries
        JOIN {schema}dim_date USING (date_key)
        JOIN {schema}dim_customer customer ON customer.customer_key = named_customer_key
        WHERE customer_type != 'Gobierno'""",
    OPERATIONS_VIEW: """
        SELECT full_date, hour_24, license_plate, full_name AS driver_name, route_code, customer_name,
               delivery_time_minutes, delay_minutes, is_on_time, fuel_consumed_liters
        FROM {schema}fact_deliveries
        JOIN {schema}dim_date USING (date_key)
        JOIN {schema}dim_time ON time_key = scheduled_time_key
        JOIN {schema}dim_vehicle USING (vehicle_key)
        JOIN {schema}dim_driver USING (driver_key)
        JOIN {schema}dim_route USING (route_key)
        JOIN {schema}dim_customer customer ON customer.customer_key = named_customer_key""",
}


def register_warehouse_views(snapshot: Snapshot) -> None:
    """Register every table in the snapshot as a temp view, plus both role views if it contains the star schema."""
    for table in snapshot.tables:
        snapshot.read(table).createOrReplaceTempView(table)
    if model.FACT_TABLE in snapshot:
        for view in ROLE_VIEWS:
            register_role_view(snapshot, view)


def register_role_view(snapshot: Snapshot, view: str) -> DataFrame:
    """Register one role view over a star schema snapshot as a temp view and return its DataFrame."""
    template = re.sub(r"\{schema\}(\w+)", r"{\1}", ROLE_VIEWS[view])
    view_df = snapshot.spark.sql(
        template, **{table: snapshot.read(table) for table in model.STAR_TABLES}
    )
    view_df.createOrReplaceTempView(view)
    return view_df


def publish(snapshot: Snapshot, schema: str = DEFAULT_SCHEMA) -> str:
    """Point the schema's tables and role views at this snapshot and return the path of the DDL script."""
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(
            f"a schema's name has only letters, digits and underscores, unlike {schema!r}"
        )
    statements = _build_ddl_statements(snapshot, schema)
    script_path = f"{_catalog_path(snapshot)}/{schema}/{snapshot.version:08d}.sql"
    if not files.exists(snapshot.spark, script_path):
        files.write_text_atomic(
            snapshot.spark,
            script_path,
            "".join(f"{statement};\n" for statement in statements),
        )
    for statement in statements:
        snapshot.spark.sql(statement)
    return script_path


def republish(snapshot: Snapshot) -> None:
    """Update every previously published schema of the warehouse to this snapshot."""
    for schema in files.list_names(snapshot.spark, _catalog_path(snapshot)):
        publish(snapshot, schema)


def _catalog_path(snapshot: Snapshot) -> str:
    return f"{snapshot.store.root}/_catalog"


def _build_ddl_statements(snapshot: Snapshot, schema: str) -> list[str]:
    root = files.qualify_path(snapshot.spark, snapshot.store.root).replace("'", r"\'")
    statements = [
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{root}/_catalog/{schema}/own-tables'"
    ]
    for table in model.STAR_TABLES:
        qualified_name = f"`{schema}`.{table}"
        columns = StructType.fromJson(snapshot.tables[table].schema).toDDL()
        location = f"LOCATION '{root}/{table}/{_folder_glob(snapshot, table)}'"
        statements += [
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns}) USING parquet {location}"
        ]
        statements += [f"ALTER TABLE {qualified_name} SET {location}"]
    for view, query in ROLE_VIEWS.items():
        statements += [
            f"CREATE OR REPLACE VIEW `{schema}`.{view} AS {query.format(schema=f'`{schema}`.')}"
        ]
    return statements


def _folder_glob(snapshot: Snapshot, table: str) -> str:
    names = [part.folder.rpartition("/")[2] for part in snapshot.parts(table)]
    if not names:
        files.make_folder(snapshot.spark, f"{snapshot.store.root}/{table}/_empty")
        return "_empty"
    return names[0] if len(names) == 1 else f"{{{','.join(names)}}}"
