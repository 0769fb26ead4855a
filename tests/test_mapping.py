"""Tests for parsing feed columns and mapping rows to the nested product schema."""

import logging
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType

from shelfwright.errors import CatalogError, MissingColumnsError
from shelfwright.functions import cells, fields
from shelfwright.operators.catalog import conform_to_schema
from shelfwright.operators.feed import validate_feed, with_typed_columns
from shelfwright.operators.mapping import map_products
from shelfwright.operators.profiles import validate_profiles, apply_mapping_profiles
from shelfwright.operators.taxonomy import resolve_tree
from shelfwright.options import MappingOptions
from shelfwright.schema import CATALOG_FIELDS, CATALOG_SCHEMA
from tests.support import make_feed_row, frame, make_category_df, to_sorted_tuples

EMPTY_PRODUCT = {
    field.name: [] if isinstance(field.dataType, ArrayType) else None
    for field in CATALOG_SCHEMA
}


@pytest.fixture(scope="module")
def tree(spark):
    return resolve_tree(make_category_df(spark))


def evaluate(spark, column, values, expression):
    df = frame(spark, "product_feed", [{column: value} for value in values])
    return dict(df.select(column, expression).collect())


def map_single_product(validated_df, options=MappingOptions()):
    (row,) = map_products(validated_df, options).drop("line_no").collect()
    return row.asDict(recursive=True)


def test_parse_integer_accepts_only_ascii_digits_within_64_bits(spark):
    valid = {
        "007": 7,
        " +7 ": 7,
        "-0": 0,
        "0" * 40 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "+",
        "7.0",
        "7.9",
        "1_000",
        "1e3",
        "7\n",
        "\t7",
        "٧",
        "7L",
        "- 7",
        str(2**63),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate(spark, "inventory", expected, cells.parse_integer("inventory"))
        == expected
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 1.50 ": 1.5, "7.": 7.0, ".5": 0.5, "-2E+2": -200.0, "1e-999": 0.0}
    invalid = [
        None,
        "",
        ".",
        "e5",
        "1e",
        "49,90",
        "$40",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
    ]
    expected = valid | dict.fromkeys([*invalid, "9" * 50_000 + "x"])
    assert (
        evaluate(spark, "salePrice", expected, cells.parse_number("salePrice"))
        == expected
    )


def test_size_labels(spark):
    expected = {
        "1:S,2:M": ["S", "M"],
        None: [],
        "": [],
        "One Size": [],
        "1:One Size,M": [],
        "1:one size": ["one size"],
        "1: S, 2:M": [" S", "M"],
        "1:S,2:S": ["S", "S"],
        "a:b:c": ["b"],
        "1:": [""],
        "1:a\nb": ["a\nb"],
        "1:S,M": None,
        "1:S,": None,
        ",".join(["1:S"] * 20_000): ["S"] * 20_000,
    }
    assert evaluate(spark, "sizes", expected, fields.size_labels()) == expected


def test_words_extracts_lowercase_alphanumeric_tokens(spark):
    expected = {"Écru-42 限定🧵a_B ½": ["écru", "42", "限定", "a", "b"], "?!": []}
    assert evaluate(spark, "summary", expected, cells.words("summary")) == expected


def test_maps_feed_row_to_complete_product(spark, tree):
    row = make_feed_row(
        "0101",
        summary="Trail boot",
        description="Warm, dry",
        category="13,20",
        salePrice="79.5",
        listPrice="100",
        inventory="3",
        product_global_url="https://example.com/p/101",
        main_sq_gy_800X800="https://example.com/i/101",
        sizes="1:38,2:39",
        prod_categ="footwear",
        sap_silhouette="boot",
        sap_upper="suede",
        materialMain="leather",
        date_published="2024-01-01",
    )

    def make_attribute(key, text, searchable, indexable):
        return {
            "key": key,
            "value": {
                "text": [text],
                "numbers": [],
                "searchable": searchable,
                "indexable": indexable,
            },
        }

    assert map_single_product(
        validate_feed(frame(spark, "product_feed", [row]), tree)
    ) == EMPTY_PRODUCT | {
        "id": "101",
        "type": "PRIMARY",
        "primaryProductId": "101",
        "categories": ["Women > Shoes > Boots", "Sale"],
        "title": "Trail boot",
        "description": "Warm, dry",
        "attributes": [
            make_attribute("sap_silhouette", "boot", False, True),
            make_attribute("sap_upper", "suede", True, True),
            make_attribute("materialMain", "leather", False, False),
        ],
        "tags": ["footwear"],
        "priceInfo": {"currencyCode": "USD", "price": 79.5, "originalPrice": 100.0}
        | dict.fromkeys(["cost", "priceEffectiveTime", "priceExpireTime"]),
        "availability": "IN_STOCK",
        "availableQuantity": 3,
        "uri": "https://example.com/p/101",
        "images": [{"uri": "https://example.com/i/101", "height": 800, "width": 800}],
        "sizes": ["38", "39"],
        "materials": ["leather"],
    }


def test_mapping_options_support_arbitrary_column_names(spark, tree):
    special_column = "it's a.b `c` \\"
    row = make_feed_row(
        1,
        inventory="-2",
        sizes="S",
        silhouette=" ",
        prod_categ="a,b",
        sap_upper="0",
        date_published="soon",
    )
    feed_df = frame(spark, "product_feed", [row]).withColumnRenamed(
        "sap_upper", special_column
    )
    options = MappingOptions(
        tags=("silhouette", "prod_categ", "sap_heelType", "silhouette"),
        attributes=(special_column,),
        searchable=(special_column,),
        materials=(),
        available_time=True,
        currency="${spark.app.name}",
        image_size=64,
    )

    product = map_single_product(validate_feed(feed_df, tree), options)

    assert product["tags"] == [" ", "a,b", " "]
    assert product["attributes"] == [
        {
            "key": special_column,
            "value": {
                "text": ["0"],
                "numbers": [],
                "searchable": True,
                "indexable": False,
            },
        }
    ]
    assert (product["materials"], product["sizes"], product["availableTime"]) == (
        [],
        [],
        "soon",
    )
    assert (product["availability"], product["availableQuantity"]) == (
        "OUT_OF_STOCK",
        -2,
    )
    assert product["priceInfo"]["currencyCode"] == "${spark.app.name}"
    assert product["images"] == [{"uri": "", "height": 64, "width": 64}]


def test_map_products_raises_on_missing_columns(spark, tree):
    validated_df = validate_feed(frame(spark, "product_feed", []), tree)
    with pytest.raises(MissingColumnsError, match="colour"):
        map_products(validated_df, MappingOptions(tags=("colour",)))


def test_with_typed_columns_raises_on_column_name_collision(spark):
    with pytest.raises(CatalogError, match="Quantity"):
        with_typed_columns(
            frame(spark, "product_feed", []).withColumnRenamed("silhouette", "Quantity")
        )


def test_parses_options_from_ini():
    ini_body = "tags=a,b\nattributes_key=c, d%\nattributes_indexable=c\nattributes_searchable=\nmaterials=e"
    assert MappingOptions.from_ini(
        f"[OPTIONS]\n# a remark\n{ini_body}"
    ) == MappingOptions(
        tags=("a", "b"),
        attributes=("c", " d%"),
        indexable=("c",),
        searchable=(),
        materials=("e",),
    )


def test_example_config_matches_defaults():
    example_path = Path(__file__).parents[1] / "mapping.example.ini"
    assert MappingOptions.from_ini(example_path.read_text()) == MappingOptions()


def test_profiles_with_unknown_columns_are_rejected_and_logged(spark, caplog):
    feed_df = frame(spark, "product_feed", [make_feed_row(1)])
    profiles_df = frame(
        spark,
        "mapping_profiles",
        [{"profile": "typo", "tags": "sizes, sizes", "materials": "Summary"}],
    )

    with caplog.at_level(logging.WARNING):
        profiles = validate_profiles(profiles_df, feed_df)

    assert dict(profiles.refused.collect()) == {"typo": [" sizes", "Summary"]}
    assert "Summary" in caplog.text
    assert apply_mapping_profiles(feed_df, profiles.accepted).count() == 0


def test_applies_large_number_of_profiles(spark, either_join):
    feed_df = frame(
        spark, "product_feed", [make_feed_row(1, sizes="S"), make_feed_row(2)]
    )
    profiles = [
        {"profile": str(index), "tags": ",".join(["sizes"] * (index % 3))}
        for index in range(700)
    ]

    mapped_df = apply_mapping_profiles(
        feed_df,
        validate_profiles(frame(spark, "mapping_profiles", profiles), feed_df).accepted,
    )

    expected = [
        (str(index), key, ["S"] * (index % 3) * (key == 1))
        for index in range(700)
        for key in (1, 2)
    ]
    assert to_sorted_tuples(mapped_df, "profile", "id", "tags") == sorted(expected)


def test_conform_to_schema_fills_missing_fields(spark):
    partial_df = spark.sql(
        "select 'x' surplus, 'a' title, '1' id, named_struct('genders', array('f')) audience"
    )

    conformed_df = conform_to_schema(partial_df)

    assert tuple(conformed_df.columns) == CATALOG_FIELDS
    expected = EMPTY_PRODUCT | {
        "id": "1",
        "title": "a",
        "audience": {"genders": ["f"], "ageGroups": []},
    }
    assert conformed_df.first().asDict(recursive=True) == expected
