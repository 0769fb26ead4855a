"""Configuration options for mapping feed rows to products."""

from __future__ import annotations

import configparser
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from shelfwright.schema import ATTRIBUTE_COLUMNS, CORE_COLUMNS

# Maps the setting names used in configuration files and profile tables to MappingOptions fields.
LIST_SETTINGS = {
    "tags": "tags",
    "attributes_key": "attributes",
    "attributes_indexable": "indexable",
    "attributes_searchable": "searchable",
    "materials": "materials",
}


@dataclass(frozen=True)
class MappingOptions:
    """Source columns and constants for the product mapping. An empty list disables the corresponding output.

    Attributes:
        tags: Columns whose non-empty values become tags.
        attributes: Columns whose non-empty values become key/value attributes.
        indexable: Attribute columns that shoppers can filter by.
        searchable: Attribute columns included in text search.
        materials: Columns whose non-empty values become materials.
        available_time: Whether ``date_published`` is copied, unparsed, into ``availableTime``.
        keep_manual_fields: Whether a refresh preserves the stored values of fields that no feed supplies.
        currency: Currency code for both prices.
        image_size: Height and width of the product image, in pixels.
        root_code: The parent code that marks a category as a department.
        separator: Delimiter between category names in a breadcrumb.
    """

    tags: tuple[str, ...] = ("prod_categ",)
    attributes: tuple[str, ...] = ATTRIBUTE_COLUMNS
    indexable: tuple[str, ...] = ("sap_silhouette", "sap_upper")
    searchable: tuple[str, ...] = ("sap_upper",)
    materials: tuple[str, ...] = ("materialMain",)
    available_time: bool = False
    currency: str = "USD"
    image_size: int = 800
    root_code: str = "1"
    separator: str = " > "
    keep_manual_fields: bool = False

    @classmethod
    def from_settings(cls, settings: Mapping[str, str | None]) -> MappingOptions:
        """Parse the five comma-separated list settings. Names are not trimmed; an empty value gives an empty list."""
        raw_values = {
            option: settings.get(name) for name, option in LIST_SETTINGS.items()
        }
        return cls(
            **{
                option: tuple(value.split(",")) if value else ()
                for option, value in raw_values.items()
            }
        )

    @classmethod
    def from_ini(cls, text: str) -> MappingOptions:
        """Parse options from the ``[OPTIONS]`` section of an INI file."""
        parser = configparser.ConfigParser(interpolation=None)
        parser.read_string(text)
        return cls.from_settings(
            {name: parser.get("OPTIONS", name) for name in LIST_SETTINGS}
        )

    @property
    def cells(self) -> tuple[str, ...]:
        """The distinct feed columns required by this mapping."""
        date_columns = ("date_published",) if self.available_time else ()
        return tuple(
            dict.fromkeys(
                (
                    *CORE_COLUMNS,
                    *self.tags,
                    *self.attributes,
                    *self.materials,
                    *date_columns,
                )
            )
        )

    def unknown_cells(self, available_columns: Iterable[str]) -> list[str]:
        """Return the required columns missing from ``available_columns``. The comparison is case-sensitive."""
        available = set(available_columns)
        return [column for column in self.cells if column not in available]


DEFAULT_OPTIONS = MappingOptions()
