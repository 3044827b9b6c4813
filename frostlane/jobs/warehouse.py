"""Warehouse writes that keep lookup layouts and reporting views in sync with their base tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from frostlane.jobs.layouts import LAYOUTS, Layout, build_layout_rows, write_layout
from frostlane.jobs.views import (
    VIEW_SOURCE_TABLES,
    register_catalog_views,
    register_views,
    build_reporting_views,
)
from frostlane.policy import REPORTING_DATE
from frostlane.sources.store import DraftRelease, TableStore
from frostlane.sources.tables import Tables

_AS_OF = "views_as_of"
_DATABASES = "view_databases"


class Warehouse(TableStore):
    """A table store that refreshes derived datasets with every release.

    Existing layouts and materialised catalog views are refreshed in the same release that changes
    their base tables. The views are then re-registered against that release. If a job fails
    between these steps, the views serve the previous release until the next job runs.
    """

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root)

    @contextmanager
    def publish(self) -> Iterator[DraftRelease]:
        """Extend `TableStore.publish` to refresh stale layouts and views."""
        with super().publish() as draft:
            yield draft
            tables = Tables(self.spark, draft.read)
            stale_layouts = [
                layout
                for layout in LAYOUTS
                if _is_stale(draft, layout.name, layout.table.name)
            ]
            stale_views = [
                name
                for name, source_names in VIEW_SOURCE_TABLES.items()
                if draft.notes.get(_DATABASES)
                and (name not in draft or _is_stale(draft, name, *source_names))
            ]
            draft.write_all(
                *[
                    partial(_update_layout, draft, layout, tables)
                    for layout in stale_layouts
                ],
                *[
                    partial(_materialise_view, draft, name, tables)
                    for name in stale_views
                ],
            )
        if _AS_OF in draft.notes:
            register_views(tables, _get_as_of_date(draft))
            for database in draft.notes[_DATABASES]:
                register_catalog_views(draft, database)


def enable_view_refresh(
    draft: DraftRelease, as_of: date, database: str | None = None
) -> None:
    """Refresh views from this release onward, in the writer's session and in `database` if given."""
    draft.notes[_AS_OF] = as_of.isoformat()
    draft.notes[_DATABASES] = sorted(
        {*draft.notes.get(_DATABASES, ()), database} - {None}
    )
    for name in VIEW_SOURCE_TABLES:
        draft.drop(name)


def publish_to_catalog(
    store: TableStore, database: str, as_of: date = REPORTING_DATE
) -> None:
    """Register the warehouse's views in a catalog database and enable automatic refresh."""
    with Warehouse(store).publish() as draft:
        enable_view_refresh(draft, as_of, database)


def _is_stale(draft: DraftRelease, name: str, *source_names: str) -> bool:
    return (
        name in draft
        and not draft.changed(name)
        and any(map(draft.changed, source_names))
    )


def _get_as_of_date(draft: DraftRelease) -> date:
    return date.fromisoformat(draft.notes[_AS_OF])


def _materialise_view(draft: DraftRelease, name: str, tables: Tables) -> None:
    draft.replace(name, build_reporting_views(tables, _get_as_of_date(draft))[name])


def _update_layout(draft: DraftRelease, layout: Layout, tables: Tables) -> None:
    """Update a layout incrementally after append-only changes; otherwise rebuild it."""
    appended_df = draft.added(layout.table.name)
    if appended_df is None:
        write_layout(draft, layout, tables)
    else:
        draft.append(layout.name, build_layout_rows(layout, appended_df))
