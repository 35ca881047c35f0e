"""Schema definitions and validation for the twelve source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_FLAG = IntegerType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "product_sales": _build_schema(
        state=_TEXT,
        store_id=_ID,
        company_id=_ID,
        insights_product_key=_ID,
        customer_key=_ID,
        receipt_id=_ID,
        base_price=DecimalType(15, 2),
        discount=DecimalType(20, 4),
        is_delivery=_FLAG,
        exclude_from_insights=_FLAG,
        transaction_date_local=_TIME,
        loaded_at=_TIME,
    ),
    "fact_daily_product_sales": _build_schema(
        state=_TEXT,
        insights_product_key=_ID,
        sold_on=_DATE,
        sales=DecimalType(20, 4),
        quantity=LongType(),
        loaded_at=_TIME,
    ),
    "dim_product": _build_schema(insights_product_key=_ID, category=_TEXT, brand=_TEXT),
    "stores": _build_schema(
        store_id=_ID, state=_TEXT, company_id=_ID, active=_FLAG, date_created=_DATE
    ),
    "customers": _build_schema(customer_key=_ID, gender=_TEXT, dob=_DATE),
    "imported_products": _build_schema(
        imported_product_id=_ID,
        store_id=_ID,
        product_id=_ID,
        predicted_category_id=_ID,
        name=_TEXT,
        brand=_TEXT,
        vendor=_TEXT,
        category=_TEXT,
        product_type=_TEXT,
        unit=_TEXT,
        flagged=BooleanType(),
        flagged_date=_TIME,
        flag_comments=_TEXT,
        flagged_by=_TEXT,
        linked_by=_TEXT,
        link_date=_TIME,
        link_date_filled=_TIME,
    ),
    "products": _build_schema(
        product_id=_ID,
        product=_TEXT,
        category=_TEXT,
        segment=_TEXT,
        brand_id=_ID,
        original_brand_id=_ID,
        primary_trait_value_number=DecimalType(10, 2),
        primary_trait_name=_TEXT,
        primary_trait_value=_TEXT,
    ),
    "link_events": _build_schema(
        userid=_ID,
        action=_TEXT,
        eventdatepst=_TIME,
        unlinksource=_TEXT,
        importedproductid=_ID,
        productid=_ID,
    ),
    "categories": _build_schema(category_id=_ID, category=_TEXT),
    "brands": _build_schema(brand_id=_ID, name=_TEXT),
    "dim_brand": _build_schema(brand_id=_ID, name=_TEXT),
    "app_users": _build_schema(id=_ID, name=_TEXT),
}

# The expected primary key of each table. The two sales feeds and the event log have none.
PRIMARY_KEYS = {
    "dim_product": "insights_product_key",
    "stores": "store_id",
    "customers": "customer_key",
    "imported_products": "imported_product_id",
    "products": "product_id",
    "categories": "category_id",
    "brands": "brand_id",
    "dim_brand": "brand_id",
    "app_users": "id",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing all missing columns and type mismatches, if there are any.

    Extra columns and column order are ignored, and names are matched case-insensitively.
    """
    types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in types:
            errors.append(f"column {field.name} is missing")
        elif types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
