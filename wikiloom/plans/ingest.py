"""From the wiki to the raw tables, and to the page and hierarchy tables."""

import logging
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from wikiloom.operators import paging, records
from wikiloom.operators.load_report import COUNT_COLUMNS, build_load_report
from wikiloom.operators.pages import edges, keep_min_level_edges, build_page_rows
from wikiloom.operators.relational import first_per_key
from wikiloom.operators.responses import explode_results, select_records
from wikiloom.plans import tables
from wikiloom.plans.loading import load
from wikiloom.session import run_concurrently
from wikiloom.settings import ApiResource, WikiSource
from wikiloom.sources import schemas
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.scratch import stage
from wikiloom.sources.store import Store
from wikiloom.sources.wiki import WikiServer, build_request_url

logger = logging.getLogger(__name__)

ITEM_ORIGIN_COLUMNS = ("response_id", "space_key", "start_offset", "position")


class Crawl:
    """One pass over ``spaces``. It is made at once, and not again for each table that uses it."""

    def __init__(self, source: WikiSource, server: WikiServer, spaces: DataFrame):
        if source.space_keys:
            spaces = spaces.filter(col("space_key").isin(*source.space_keys))
        logger.info("Crawling %s%s", source.base_url, source.endpoint)
        self._source = source
        self._spaces = spaces
        self._responses = server.responses(source, spaces)
        self._requests = paging.build_request_log(
            spaces, self._responses, source.page_size, source.list_key
        )

    def elements(self) -> DataFrame:
        """Every element that was read, with its JSON and the address that listed it."""
        read = explode_results(self._answers, self._source.list_key)
        return read.withColumn("url", build_request_url(self._source))

    def records(self, resource: ApiResource) -> DataFrame:
        """What a resource's selector picks from the responses that were read."""
        picked = select_records(self._answers, resource.selector, resource.key)
        return picked.withColumn("url", build_request_url(self._source))

    def audit(self) -> DataFrame:
        return paging.audit(self._spaces, self._requests, self._source.page_size)

    @cached_property
    def _answers(self) -> DataFrame:
        return paging.filter_responses_before_stop(self._responses, self._requests)


@dataclass(frozen=True)
class LoadReport:
    """What an ingest did. Its figures are worked out when they are first asked for."""

    crawl: Crawl
    items: DataFrame
    pages_before: DataFrame
    hierarchy_before: DataFrame

    @property
    def page_ids(self) -> DataFrame:
        """The ``id`` of every page that was loaded."""
        return records.filter_accepted(self.items).select("id").distinct()

    @cached_property
    def by_space(self) -> DataFrame:
        """For each crawled space its ``outcome`` and the ``load_report.COUNTS``."""
        before = self.pages_before, self.hierarchy_before
        return stage(
            build_load_report(
                self.crawl.audit(), self.items, deduplicate_items(self.items), *before
            )
        )

    def totals(self) -> dict[str, int]:
        sums = (zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS)
        return self.by_space.agg(*sums).first().asDict()


def land_raw_pages(store: Store, crawl: Crawl) -> DataFrame:
    """Replace the raw page table by a crawl's elements, and return it."""
    return store.replace(tables.RAW_PAGES, crawl.elements().drop("title", "value"))


def land_resources(
    store: Store, source: WikiSource, server: WikiServer, spaces: DataFrame
) -> dict[str, DataFrame]:
    """Crawl each of the source's resources, and replace its table ``raw_NAME``; return those."""
    with store.update() as update:

        def land_one(resource: ApiResource) -> tuple[str, DataFrame]:
            picked = Crawl(source.at(resource), server, spaces).records(resource)
            return resource.name, update.replace(
                f"raw_{resource.name}", picked.drop("record")
            )

        return dict(
            run_concurrently(
                store.spark, *(partial(land_one, r) for r in source.resources)
            )
        )


def parse_items(elements: DataFrame) -> DataFrame:
    """Add to every element the columns of its page record, or the ``reason`` why it has none."""
    found = records.find_pages(elements.drop("title"), "payload", "value")
    return records.extract_page_fields(found).drop("value")


def land_items(store: Store, crawl: Crawl) -> DataFrame:
    """``land`` and ``parse_items`` in one write. Items without a loadable page are set aside."""
    with store.update() as update:
        items = update.replace(tables.RAW_PAGES, parse_items(crawl.elements()))
        update.replace(tables.REJECTED_ITEMS, select_rejected_items(items))
    return items


def select_rejected_items(items: DataFrame) -> DataFrame:
    return records.filter_rejected(items).select(
        *ITEM_ORIGIN_COLUMNS, "reason", "payload"
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    """One item for every page: that with the highest version, then the last listed."""
    newest_first = [desc(column) for column in ("version", "response_id", "position")]
    return first_per_key(records.filter_accepted(items), ["id"], newest_first)


def ingest(
    crawl: Crawl,
    store: Store,
    drop_existing: bool = False,
    reload_on_conflict: bool = False,
    strict: bool = False,
) -> LoadReport:
    """Land a crawl and load the pages of its ``winners`` and the edges of all accepted items.

    With ``strict``, a page that lacks its id or title stops the load. The other options are those
    of ``load``.
    """
    items = land_items(store, crawl)
    if strict and not items.filter("reason IN ('null_id', 'no_title')").isEmpty():
        raise ValueError(
            f"some pages lack an id or a title; see the table {tables.REJECTED_ITEMS}"
        )
    pages = build_page_rows(deduplicate_items(items))
    loaded_edges = keep_min_level_edges(edges(records.filter_accepted(items)))
    declared = {
        tables.PAGES: schemas.PAGES_SCHEMA,
        tables.HIERARCHY: schemas.HIERARCHY_SCHEMA,
    }
    before = {name: store.read(name) for name in declared if name in store}
    if not load(store, pages, loaded_edges, None, drop_existing, reload_on_conflict):
        before = {}
    for name in declared.keys() - before.keys():
        before[name] = create_local_df(store.spark, [], declared[name])
    report = LoadReport(crawl, items, before[tables.PAGES], before[tables.HIERARCHY])
    if logger.isEnabledFor(logging.INFO):
        totals = ", ".join(f"{name} {count}" for name, count in report.totals().items())
        logger.info("Loaded into %s: %s", store.root, totals)
    return report
