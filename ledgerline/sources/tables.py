"""Declared schemas of the raw extracts and a strict Parquet reader.

Each extract is read with its declared column names and types. A file whose schema
differs fails the read instead of being coerced, so a changed upstream export is caught
at the bronze boundary rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas, as DDL, of every table the jobs read.
SCHEMAS: dict[str, str] = {
    # ERP extracts
    "erp_customers": (
        "customer_number string, name string, name_2 string, country_code string, city string, "
        "street string, postal_code string, industry_code string, account_group string"
    ),
    "erp_countries": "language string, country_code string, country_name string",
    "erp_companies": "company_code string, company_name string, currency string, country_code string",
    "erp_materials": (
        "material_number string, description string, material_type string, material_group string, "
        "unit string, gross_weight decimal(13,3), weight_unit string"
    ),
    "erp_order_headers": (
        "order_number string, order_date date, customer_number string, sales_org string, currency string, "
        "net_value decimal(15,2), order_type string, company_code string"
    ),
    "erp_order_items": (
        "order_number string, item_number string, material_number string, quantity decimal(13,3), "
        "unit_price decimal(11,2), currency string, plant string, storage_location string"
    ),
    # CRM extracts
    "crm_accounts": (
        "id string, name string, erp_customer_number string, industry string, billing_country string, "
        "annual_revenue decimal(18,2), owner_name string, created_date date"
    ),
    "crm_opportunities": (
        "id string, name string, account_id string, amount decimal(18,2), stage_name string, "
        "close_date date, type string, lead_source string, created_date date"
    ),
    # intake feed, plant and support
    "order_intake": (
        "batch_id bigint, loaded_at timestamp_ntz, order_id string, customer_name string, order_date string, "
        "total_amount string, quantity string, status string"
    ),
    "production": (
        "production_date date, plant_id string, plant_name string, line_name string, product_name string, "
        "shift_name string, availability_pct double, performance_pct double, quality_pct double, "
        "good_units_produced bigint, total_units_produced bigint, scrapped_units bigint, downtime_minutes bigint"
    ),
    "plant_issues": (
        "issue_id string, production_line string, issue_type string, description string, severity string, "
        "status string, created_at timestamp_ntz, resolved_at timestamp_ntz, plant_id string"
    ),
    "support_tickets": (
        "ticket_id string, received_at timestamp_ntz, customer_name string, customer_account_tier string, "
        "ticket_text string, expected_output struct<division:string,issue_type:string,priority:string,"
        "customer_segment:string,sla_flag:boolean>"
    ),
    # nested documents: work orders, sales orders, labelled examples and agent runs
    "work_orders": (
        "wo_id string, product_name string, production_line string, quantity bigint, due_date date, status string, "
        "material_status string, plant_id string, "
        "materials array<struct<material_name:string,qty_required:bigint,qty_on_hand:bigint,qty_short:bigint,"
        "expected_resolution:date,impact_severity:string>>, "
        "deliveries array<struct<promise_date:date,estimated_ship:date,on_time:boolean,risk_reason:string>>"
    ),
    "sales_orders": (
        "order_id bigint, customer_name string, region string, order_date date, requested_ship_date date, "
        "status string, priority string, channel string, sales_rep string, "
        "lines array<struct<line_number:bigint,product_name:string,category:string,quantity:bigint,"
        "unit_price:decimal(10,2),discount_pct:decimal(5,2),total_amount:decimal(12,2)>>, "
        "shipments array<struct<shipment_number:bigint,ship_date:date,warehouse:string,on_time:boolean,"
        "days_to_ship:bigint,shipping_cost:decimal(10,2),carrier:string>>, "
        "notes array<struct<note_number:bigint,note_type:string,note_content:string>>"
    ),
    "labelled_set": "example_id string, ticket_text string, expected_output string",
    "agent_traces": (
        "trace_id bigint, run_name string, question_id string, attempt bigint, answer string, "
        "tool_calls array<string>, duration_ms bigint, status string, "
        "ground_truth struct<question:string,expected_tools:array<string>,expected_answer:string>"
    ),
    # shared order, text and telemetry tables
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ERP_CRM_EXTRACTS = (
    "erp_customers", "erp_countries", "erp_companies", "erp_materials",
    "erp_order_headers", "erp_order_items", "crm_accounts", "crm_opportunities",
)


class SchemaMismatch(ValueError):
    """An extract's stored schema differs from its declared schema."""


def declared_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, source_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; with ``strict`` a schema differing from the declared one fails."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if strict and name in SCHEMAS:
        want = _shape(declared_schema(name))
        got = _shape(df.schema)
        if got != want:
            raise SchemaMismatch(f"{name}: declared {want}, stored {got}")
    return df


class Tables:
    """Lazy access to the tables of one source folder, e.g. ``Tables(spark, d).erp_customers``."""

    def __init__(self, spark: SparkSession, source_dir: str, strict: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.strict = strict
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name, self.strict)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A table of a source folder read as a file stream with its declared schema.

    When ``<name>.parquet`` is a folder its files are streamed (new files landing in it are
    picked up); when it is a single file, the source folder is streamed with a filter on that
    file name."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
