"""Schema definitions and validation for the source tables."""

from pyspark.sql import DataFrame

Schema = dict[str, str]

RULE_TABLE_SCHEMA: Schema = {
    "id": "bigint",
    "if_bought": "string",
    "then_also": "string",
    "created_at": "string",
    "updated_at": "string",
}
SALE_SCHEMA: Schema = {
    "sale_number": "string",
    "customer_id": "bigint",
    "sale_date": "timestamp",
}
SOURCE_SCHEMAS: dict[str, Schema] = {
    "sale_details": {
        "sales_master_id": "bigint",
        "inventory_id": "bigint",
        "item_id": "string",
        "quantity": "double",
        "created_at": "timestamp",
    },
    "sales_master": {"id": "bigint", **SALE_SCHEMA},
    "contacts_master": {"id": "bigint", "customerid": "bigint"},
    "inventory_master": {
        "id": "bigint",
        "description_1": "string",
        "category_code_id": "bigint",
    },
    "lookup_master": {"id": "bigint", "lookup_key": "string", "lookup_value": "string"},
    "sale_changes": {
        "change_id": "bigint",
        "change_type": "string",
        "sales_master_id": "bigint",
        **SALE_SCHEMA,
    },
    "till_exports": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "live_rules": RULE_TABLE_SCHEMA,
}

# Rule mining does not need dates, so only jobs that use these columns fail if they are missing.
OPTIONAL_COLUMNS = {("sale_details", "created_at"), ("sales_master", "sale_date")}

# Some shops store customer ids as strings, in which case '7' and '007' are different customers.
NUMBER_OR_TEXT_COLUMNS = {("contacts_master", "customerid")}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names, leaving values unchanged."""
    stripped_names = [name.strip() for name in df.columns]
    return df if stripped_names == df.columns else df.toDF(*stripped_names)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a source table's declared columns, raising if a required one is missing."""
    df = strip_column_names(df)
    source_cols = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    select_exprs = []
    for column, declared_type in SOURCE_SCHEMAS[table].items():
        if column in source_cols:
            name, dtype = source_cols[column]
            keep_string = (
                dtype == "string" and (table, column) in NUMBER_OR_TEXT_COLUMNS
            )
            needs_date_format = (
                dtype.startswith("timestamp") and declared_type == "string"
            )
            expr = (
                f"date_format(`{name}`, 'yyyy-MM-dd HH:mm:ss')"
                if needs_date_format
                else f"`{name}`"
            )
            select_exprs.append(
                f"CAST({expr} AS {dtype if keep_string else declared_type}) AS {column}"
            )
        elif (table, column) not in OPTIONAL_COLUMNS:
            raise ValueError(
                f"Table {table} lacks the column {column}; it has {df.columns}"
            )
    return df.selectExpr(*select_exprs)
