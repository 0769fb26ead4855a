"""Roll back catalog refreshes to recover from a corrupt feed."""

from datetime import date

from shelfwright.errors import VersionNotFoundError
from shelfwright.schema import CATALOG_SCHEMA
from shelfwright.sources.catalog_store import CATALOG_TABLE, CatalogStore
from shelfwright.sources.store import Table, Version

_EMPTY_CATALOG = Version(0, {CATALOG_TABLE: Table(CATALOG_SCHEMA.jsonValue(), [])}, {})


def roll_back(store: CatalogStore, feed_date: date) -> Version:
    """Restore the catalog to its state after loading the feeds up to and including ``feed_date``.

    If there are no such feeds, restore the version before the first dated feed, or an empty catalog if none exists.
    """
    versions = list(store.history())
    dated_versions = [version for version in versions if version.notes.get("feed_date")]
    if versions and not dated_versions:
        raise VersionNotFoundError(
            f"no version of {store.location} has a feed date; restore one by its number"
        )

    loaded_dates = {
        day
        for version in dated_versions
        for day in version.notes.get("feed_dates", [version.notes["feed_date"]])
    }
    target_date = max(
        (day for day in loaded_dates if day <= feed_date.isoformat()), default=None
    )
    if target_date is None:
        return store.restore(
            next(
                (v for v in versions if v.number < dated_versions[-1].number),
                _EMPTY_CATALOG,
            )
        )
    for version in dated_versions:
        if version.notes["feed_date"] == target_date:
            return store.restore(version)
    raise VersionNotFoundError(
        f"the feed of {target_date} was loaded together with later ones and has no version of its own"
    )
