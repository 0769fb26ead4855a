"""Define and enforce the limits that downstream consumers set on tags, attributes and materials."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum element counts and string lengths that consumers accept, and the required pattern for indexable keys.
MAX_TAGS, MAX_TAG_CHARS = 250, 1000
MAX_ATTRIBUTES = 200
MAX_VALUES = 400
MAX_TEXT_CHARS = 256
MAX_MATERIALS, MAX_MATERIAL_CHARS = 20, 128
INDEXABLE_KEY = r"\A[a-zA-Z0-9][a-zA-Z0-9_]*\z"

LIMIT_RULES = {
    "tag_count": f"size(tags) > {MAX_TAGS}",
    "tag_length": f"exists(tags, tag -> length(tag) > {MAX_TAG_CHARS})",
    "attribute_count": f"size(attributes) > {MAX_ATTRIBUTES}",
    "attribute_key": f"exists(attributes, a -> a.value.indexable and coalesce(a.key, '') not rlike r'{INDEXABLE_KEY}')",
    "text_count": f"exists(attributes, a -> size(a.value.text) > {MAX_VALUES})",
    "text_empty": "exists(attributes, a -> exists(a.value.text, text -> coalesce(text, '') = ''))",
    "text_length": f"exists(attributes, a -> exists(a.value.text, text -> length(text) > {MAX_TEXT_CHARS}))",
    "number_count": f"exists(attributes, a -> size(a.value.numbers) > {MAX_VALUES})",
    "material_count": f"size(materials) > {MAX_MATERIALS}",
    "material_length": f"exists(materials, material -> length(material) > {MAX_MATERIAL_CHARS})",
}


def enforce_field_limits() -> dict[str, Column]:
    """Drop overlong values from tags, attributes and materials, then cap each array. Strings are never truncated."""

    def limit_string_array(column: str, max_chars: int, max_items: int) -> Column:
        return F.slice(
            F.filter(
                column, lambda text: text.isNull() | (F.length(text) <= max_chars)
            ),
            1,
            max_items,
        )

    def limit_attribute(attribute: Column) -> Column:
        value = attribute["value"]
        valid_texts = F.filter(
            value["text"], lambda text: F.length(text).between(1, MAX_TEXT_CHARS)
        )
        has_indexable_key = F.coalesce(attribute["key"], F.lit("")).rlike(INDEXABLE_KEY)
        return (
            attribute.withField("value.text", F.slice(valid_texts, 1, MAX_VALUES))
            .withField("value.numbers", F.slice(value["numbers"], 1, MAX_VALUES))
            .withField(
                "value.indexable",
                F.when(value["indexable"], has_indexable_key).otherwise(
                    value["indexable"]
                ),
            )
        )

    return {
        "tags": limit_string_array("tags", MAX_TAG_CHARS, MAX_TAGS),
        "attributes": F.transform(
            F.slice("attributes", 1, MAX_ATTRIBUTES), limit_attribute
        ),
        "materials": limit_string_array("materials", MAX_MATERIAL_CHARS, MAX_MATERIALS),
    }
