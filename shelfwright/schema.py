"""Schemas for the input feeds and the output catalog."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IN_STOCK = "IN_STOCK"
OUT_OF_STOCK = "OUT_OF_STOCK"

CATEGORY_COLUMNS = ("code", "name", "super_category")

# Product feed columns that every mapping reads, regardless of its options.
CORE_COLUMNS = (
    "productCode",
    "summary",
    "description",
    "category",
    "categoryGallery",
    "salePrice",
    "listPrice",
    "inventory",
    "product_global_url",
    "main_sq_gy_800X800",
    "sizes",
)

# Product feed columns that become attributes by default.
ATTRIBUTE_COLUMNS = (
    "sap_silhouette",
    "sap_upper",
    "sap_heelType",
    "sap_toeShape",
    "silhouette",
    "materialUpper",
    "materialMain",
)

FEED_COLUMNS = (*CORE_COLUMNS, "prod_categ", *ATTRIBUTE_COLUMNS, "date_published")

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def has_fixed_width(data_type: DataType) -> bool:
    """Return whether values of this type have a small, fixed size in bytes."""
    return isinstance(data_type, (NumericType, BooleanType, DateType, TimestampType))


def struct_type(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The 32 fields of a catalog product, in the order that downstream consumers expect.
# Attributes are an array rather than a map because their order and duplicate keys are meaningful.
CATALOG_SCHEMA = struct_type(
    name=STRING,
    id=STRING,
    type=STRING,
    primaryProductId=STRING,
    collectionMemberIds=STRING_ARRAY,
    gtin=STRING,
    categories=STRING_ARRAY,
    title=STRING,
    brands=STRING_ARRAY,
    description=STRING,
    languageCode=STRING,
    attributes=ArrayType(
        struct_type(
            key=STRING,
            value=struct_type(
                text=STRING_ARRAY,
                numbers=ArrayType(DOUBLE),
                searchable=BOOLEAN,
                indexable=BOOLEAN,
            ),
        )
    ),
    tags=STRING_ARRAY,
    priceInfo=struct_type(
        currencyCode=STRING,
        price=DOUBLE,
        originalPrice=DOUBLE,
        cost=DOUBLE,
        priceEffectiveTime=STRING,
        priceExpireTime=STRING,
    ),
    rating=struct_type(
        ratingCount=LONG, averageRating=DOUBLE, ratingHistogram=ArrayType(LONG)
    ),
    expireTime=STRING,
    ttl=struct_type(seconds=LONG, nanos=LONG),
    availableTime=STRING,
    availability=STRING,
    availableQuantity=LONG,
    fulfillmentInfo=ArrayType(struct_type(type=STRING, placeIds=STRING_ARRAY)),
    uri=STRING,
    images=ArrayType(struct_type(uri=STRING, height=LONG, width=LONG)),
    audience=struct_type(genders=STRING_ARRAY, ageGroups=STRING_ARRAY),
    colorInfo=struct_type(colorFamilies=STRING_ARRAY, colors=STRING_ARRAY),
    sizes=STRING_ARRAY,
    materials=STRING_ARRAY,
    patterns=STRING_ARRAY,
    conditions=STRING_ARRAY,
    retrievableFields=STRING,
    publishTime=STRING,
    promotions=ArrayType(struct_type(promotionId=STRING)),
)

CATALOG_FIELDS = tuple(CATALOG_SCHEMA.names)
