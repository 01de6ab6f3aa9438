"""Crawl a wiki, index it and answer questions over it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wikiloom.plans import (
    answer,
    curate,
    embed,
    ingest,
    purge,
    refresh,
    resource_merges,
    resources,
)
from wikiloom.queries import all_queries
from wikiloom.session import build_session, prepare_session
from wikiloom.settings import Settings
from wikiloom.sources import schemas
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.store import Store
from wikiloom.sources.wiki import HttpWikiClient, SavedResponses, WikiServer

logger = logging.getLogger(__name__)

_SPACES_SCHEMA = "space_key string"
_QUESTIONS_SCHEMA = "question_id long, question string"
_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wikiloom").setLevel(options.log_level)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:31}{_get_docstring_summary(query)}")
        return 0
    settings = Settings.load(options.config)
    spark = prepare_session(
        SparkSession.getActiveSession() or build_session(options.master)
    )
    return options.run(spark, options, settings) or 0


def _ingest(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Crawl the wiki and merge it into the page and hierarchy tables."""
    store = Store(spark, options.store)
    crawl = _create_crawl(spark, options, settings)
    ingest.ingest(
        crawl, store, options.drop_existing, options.reload_on_conflict, options.strict
    )


def _curate(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> int:
    """Build, publish and test the document and chunk tables."""
    store = Store(spark, options.store)
    curate.publish_layers(store, settings)
    failed = curate.check_layers(store).filter("NOT passed").drop("passed").collect()
    for check in failed:
        logger.warning("%s.%s fails the test %s %d times", *check)
    return 1 if failed and options.strict else 0


def _embed(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Encode the chunks and write the vector table."""
    job = embed.embed_changed if options.changed_only else embed.embed_all
    job(Store(spark, options.store), settings)


def _build(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> int:
    """Ingest, curate and embed in one run."""
    _ingest(spark, options, settings)
    status = _curate(spark, options, settings)
    if status == 0:
        embed.embed_all(Store(spark, options.store), settings)
    return status


def _refresh(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Bring a built store up to date, cutting and encoding only what has changed."""
    refresh.refresh(
        _create_crawl(spark, options, settings), Store(spark, options.store), settings
    )


def _purge(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Delete the pages that the wiki no longer lists, with all that was derived from them."""
    _write_or_show(
        purge.purge(
            Store(spark, options.store), _create_crawl(spark, options, settings)
        ),
        options,
    )


def _land(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> None:
    """Crawl every configured resource into a raw table of its own, or into typed tables."""
    job = resources.load_resources if options.typed else ingest.land_resources
    if options.merge:
        job = partial(resource_merges.merge_resources, policy=settings.drift)
    job(
        Store(spark, options.store),
        settings.source,
        *_get_server_and_spaces(spark, options, settings),
    )


def _release(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Merge the records that were held back, as far as the policy on drift now allows."""
    names = (resource.name for resource in settings.source.resources)
    resource_merges.release_quarantined(
        Store(spark, options.store), names, policy=settings.drift
    )


def _export(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Rebuild the JSON records of a resource from its merged tables."""
    _write_or_show(
        resource_merges.read_merged_records(
            Store(spark, options.store), options.resource
        ),
        options,
    )


def _unused(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """List the folders of earlier versions, which can be removed once nobody reads them."""
    for folder in Store(spark, options.store).unused_folders():
        print(folder)


def _ask(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> None:
    """Answer questions from the store's chunks and vectors."""
    if options.questions:
        questions = spark.read.schema(_QUESTIONS_SCHEMA).parquet(options.questions)
    else:
        rows = [
            {"question_id": n, "question": text}
            for n, text in enumerate(options.question, 1)
        ]
        questions = create_local_df(spark, rows, _QUESTIONS_SCHEMA)
    cache = Store(spark, options.cache) if options.cache else None
    answers = answer.ask(Store(spark, options.store), questions, settings, cache=cache)
    _write_or_show(
        answers.select("question_id", "question", "answer", "sources", "top_score"),
        options,
    )


def _query(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> None:
    """Run one of the listed queries over a folder of input tables."""
    query = all_queries()[options.name]
    offered = {"settings": settings, "output": options.store}
    taken = {
        name: offered[name]
        for name in inspect.signature(query).parameters
        if name in offered
    }
    _write_or_show(query(spark, options.data_dir, **taken), options)


def _create_crawl(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> ingest.Crawl:
    crawl = ingest.Crawl(
        settings.source, *_get_server_and_spaces(spark, options, settings)
    )
    if (
        doubtful := crawl.audit()
        .filter("outcome != 'complete' OR short_responses > 0")
        .count()
    ):
        logger.warning("The crawl may have missed pages in %d spaces", doubtful)
    return crawl


def _get_server_and_spaces(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> tuple[WikiServer, DataFrame]:
    source = settings.source
    server = HttpWikiClient(options.connections, journal=options.journal)
    if options.responses:
        server = SavedResponses(
            spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(options.responses)
        )
    if options.spaces:
        spaces = spark.read.schema(_SPACES_SCHEMA).parquet(options.spaces)
    elif source.space_keys:
        spaces = create_local_df(
            spark, [{"space_key": key} for key in source.space_keys], _SPACES_SCHEMA
        )
    else:
        raise SystemExit(
            "name the spaces with --spaces or with space_keys in the configuration"
        )
    return server, spaces


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        rows.write.parquet(options.result)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False, vertical=True)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wikiloom", description=__doc__)
    parser.add_argument("--config", help="TOML file of settings")
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(run: Callable, store_required: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=_get_docstring_summary(run)
        )
        added.add_argument(
            "--store", required=store_required, help="folder of the store"
        )
        added.set_defaults(run=run)
        return added

    ingesting = command(_ingest)
    curating = command(_curate)
    embedding = command(_embed)
    building = command(_build)
    refreshing = command(_refresh)
    purging = command(_purge)
    asking = command(_ask)
    querying = command(_query, store_required=False)
    landing = command(_land)
    exporting = command(_export)
    command(_release)
    command(_unused)

    for each in (ingesting, building, refreshing, purging, landing):
        each.add_argument("--spaces", help="Parquet table with a space_key column")
        each.add_argument(
            "--responses", help="saved responses to use instead of the network"
        )
        each.add_argument(
            "--connections", type=int, default=8, help="requests made at a time"
        )
        each.add_argument(
            "--journal", help="folder that keeps this crawl; give it again to resume"
        )
    for each in (ingesting, building):
        each.add_argument(
            "--drop-existing", action="store_true", help="start from empty tables"
        )
        each.add_argument(
            "--reload-on-conflict",
            action="store_true",
            help="do so only if the schemas conflict",
        )
    for each in (ingesting, curating, building):
        each.add_argument(
            "--strict", action="store_true", help="fail on faulty pages or tests"
        )
    for each in (purging, asking, querying, exporting):
        each.add_argument(
            "--result", help="new Parquet folder for the rows, instead of printing"
        )

    embedding.add_argument(
        "--changed-only", action="store_true", help="keep vectors still valid"
    )
    landing.add_argument(
        "--typed", action="store_true", help="infer parent and child tables"
    )
    landing.add_argument(
        "--merge", action="store_true", help="merge into such tables by key"
    )
    exporting.add_argument("resource", metavar="RESOURCE")
    asking.add_argument(
        "--cache", help="folder that keeps generated answers for later runs"
    )
    given = asking.add_mutually_exclusive_group(required=True)
    given.add_argument(
        "--question", action="append", help="a question; may be repeated"
    )
    given.add_argument("--questions", help="Parquet table of question_id and question")
    querying.add_argument("name", choices=all_queries(), metavar="NAME")
    querying.add_argument("data_dir", metavar="DATA_DIR")
    return parser
