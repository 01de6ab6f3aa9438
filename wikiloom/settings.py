"""Deployment-specific configuration, loaded from a single TOML file."""

from __future__ import annotations

import os
import re
import tomllib
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import urlsplit

from wikiloom.functions.vectors import DEFAULT_DIMENSION
from wikiloom.models.encoders import (
    Encoder,
    HashingEncoder,
    EncoderSignature,
    create_encoder,
)
from wikiloom.models.generators import (
    DEFAULT_ANSWER_TOKENS,
    ExtractiveGenerator,
    Generator,
    create_generator,
)
from wikiloom.models.tokenizers import Tokenizer, WhitespaceTokenizer, create_tokenizer

_SELECTOR_PATTERN = re.compile(r"\w+\[\*\](?:\.\w+|\[\*\])*")


@dataclass(frozen=True)
class ApiResource:
    """A paginated endpoint whose records are ingested into the table ``raw_NAME``.

    ``selector`` is a path starting at the paginated list: a name selects an object key and
    ``[*]`` selects all array elements. ``key`` is the field that identifies a record.
    """

    name: str
    path: str = "/wiki/rest/api/content"
    parameters: tuple[tuple[str, str], ...] = ()
    selector: str = "results[*]"
    key: str = "id"

    def __post_init__(self) -> None:
        object.__setattr__(self, "parameters", tuple(dict(self.parameters).items()))
        if not (
            self.name.isidentifier()
            and _SELECTOR_PATTERN.fullmatch(f"{self.selector}.{self.key}")
        ):
            raise ValueError(
                f"a resource needs a plain name, selector and key, not as in {self}"
            )


@dataclass(frozen=True)
class WikiSource:
    """The wiki's paginated content endpoint. If set, ``space_keys`` limits the spaces crawled.

    ``parameters`` are sent with every request, and ``list_key`` is the response field holding the
    results. ``resources`` are the endpoints that ``land_resources`` crawls on the same server.
    """

    base_url: str = "https://wiki.example.com"
    endpoint: str = "/wiki/rest/api/content"
    space_keys: tuple[str, ...] = ()
    expand: tuple[str, ...] = (
        "body.storage",
        "ancestors",
        "space",
        "metadata.labels",
        "version",
    )
    page_size: int = 100
    username: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    parameters: tuple[tuple[str, str], ...] = ()
    list_key: str = "results"
    resources: tuple[ApiResource, ...] = (
        ApiResource("pages", parameters={"expand": ",".join(expand)}),
        ApiResource(
            "ancestors",
            parameters={"expand": "ancestors"},
            selector="results[*].ancestors[*]",
        ),
        ApiResource(
            "labels",
            parameters={"expand": "metadata.labels"},
            selector="results[*].metadata.labels.results[*]",
            key="name",
        ),
    )

    def __post_init__(self) -> None:
        object.__setattr__(self, "parameters", tuple(dict(self.parameters).items()))
        parsed_url = urlsplit(self.base_url)
        if "@" in parsed_url.netloc:
            raise ValueError(
                "the base address is written to tables and must hold no credentials"
            )
        if parsed_url.scheme not in ("http", "https"):
            raise ValueError("the base address must start with http:// or https://")
        if self.page_size < 1:
            raise ValueError("the page size must be at least 1")
        if len({resource.name for resource in self.resources}) < len(self.resources):
            raise ValueError("resources must have different names")

    def at(self, resource: ApiResource) -> WikiSource:
        """Return a copy that targets ``resource``, keeping the same server and spaces."""
        return replace(
            self,
            endpoint=resource.path,
            expand=(),
            parameters=self.parameters + resource.parameters,
            list_key=resource.selector.partition("[")[0],
        )


@dataclass(frozen=True)
class SchemaDriftPolicy:
    """How a merge handles a record that requires a new table, column or column type.

    ``accept`` evolves the schema, ``hold`` quarantines the record and merges the rest, and
    ``refuse`` rejects the whole load. If a record needs several changes, the strictest applies.
    """

    new_table: str = "accept"
    new_column: str = "accept"
    new_type: str = "accept"

    def __post_init__(self) -> None:
        if not {*vars(self).values()} <= {"accept", "hold", "refuse"}:
            raise ValueError(
                f"the actions on drift are accept, hold and refuse, not as in {self}"
            )


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and overlap between consecutive chunks, both in words."""

    size: int = 200
    overlap: int = 40

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"the overlap must be at least 0 and below the size, not as in {self}"
            )


@dataclass(frozen=True)
class ContentChunkingConfig:
    """Content-defined chunking settings, for chunks of ``shortest`` to ``longest`` words.

    The final chunk is exempt from this range. Whether a word is a good chunk boundary depends
    only on the window of ``mark_words`` words ending at it.
    """

    shortest: int = 50
    longest: int = 200
    mark_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.mark_words <= self.shortest <= self.longest:
            raise ValueError(
                f"a mark must fit the shortest chunk and that the longest: {self}"
            )


@dataclass(frozen=True)
class LayerSchemas:
    """The catalog schema of each curated layer. Layers without one use ``default``."""

    default: str = "raw_wiki"
    staging: str | None = "stg_wiki"
    intermediate: str | None = "int_wiki"
    marts: str | None = "analytics"

    def schema_of(self, layer: str) -> str:
        return (getattr(self, layer) or "").strip() or self.default


@dataclass(frozen=True)
class ModelConfig:
    """Model settings. ``encoder`` embeds chunks and questions as vectors of size ``dimension``."""

    encoder: Encoder = HashingEncoder()
    dimension: int = DEFAULT_DIMENSION
    tokenizer: Tokenizer = WhitespaceTokenizer()
    generator: Generator = ExtractiveGenerator()

    @property
    def signature(self) -> EncoderSignature:
        return EncoderSignature(self.encoder.name, self.dimension)

    @classmethod
    def named(
        cls,
        encoder: str = "hashing",
        dimension: int = DEFAULT_DIMENSION,
        tokenizer: str = "whitespace",
        generator: str = "extractive",
        max_answer_tokens: int = DEFAULT_ANSWER_TOKENS,
    ) -> ModelConfig:
        return cls(
            create_encoder(encoder, dimension),
            dimension,
            create_tokenizer(tokenizer),
            create_generator(generator, max_answer_tokens),
        )


@dataclass(frozen=True)
class AnswerConfig:
    """The number of search hits used as context, and the prompt's token limit.

    Long prompts are truncated from the end. ``keep_question`` truncates the context instead.
    """

    hits: int = 5
    max_prompt_tokens: int = 1024
    keep_question: bool = False

    def __post_init__(self) -> None:
        if self.hits < 1 or self.max_prompt_tokens < 1:
            raise ValueError(f"hits and tokens must be at least 1, not as in {self}")


@dataclass(frozen=True)
class AnnConfig:
    """Approximate nearest neighbour (ANN) search settings, trading compute against recall.

    ``cells`` is the number of IVF cells, by default twice the square root of the vector count.
    Their centroids are trained in ``passes`` iterations over all vectors. Each query searches its
    nearest ``probes`` cells. By default, ``probes`` is tuned to reach the target ``recall`` against
    exact search on a sample of about ``trial_questions`` questions.
    """

    cells: int | None = None
    passes: int = 4
    probes: int | None = None
    recall: float = 0.97
    trial_questions: int = 256

    def __post_init__(self) -> None:
        counts = self.cells, self.passes, self.probes, self.trial_questions
        if (
            any(count is not None and count < 1 for count in counts)
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                f"counts must be at least 1 and recall a share, not as in {self}"
            )


@dataclass(frozen=True)
class ProductQuantizationConfig:
    """Product quantization (PQ) search settings, trading index size against recall.

    A code has one byte for each of ``parts`` subvectors, plus one extra byte. Each query's top
    ``shortlist`` candidates are reranked with exact scores. Codebooks are trained on a sample of
    about ``training_vectors`` vectors (always fewer than twice that); all vectors are encoded.

    A query scans its nearest cells until they cover ``least_scanned`` codes, or more if needed to
    reach the target ``recall`` against exact search. A corpus up to that size is scanned in full.
    """

    parts: int = 16
    shortlist: int = 40
    training_vectors: int = 20_000
    least_scanned: int = 25_000
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1:
            raise ValueError(f"recall must be a share, not {self.recall}")
        if (
            min(self.parts, self.shortlist, self.least_scanned) < 1
            or self.training_vectors < 256
        ):
            raise ValueError(
                f"counts must be at least 1 and the sample 256, not as in {self}"
            )


@dataclass(frozen=True)
class CandidateConfig:
    """Candidate models and chunk sizes to evaluate as replacements for the current ones."""

    models: ModelConfig = ModelConfig.named("hashing", 128, generator="extractive:100")
    chunkings: tuple[ChunkingConfig, ...] = (
        ChunkingConfig(100, 20),
        ChunkingConfig(200, 40),
        ChunkingConfig(400, 80),
    )

    def __post_init__(self) -> None:
        if (
            not 0
            < len(self.chunkings)
            == len({chunking.size for chunking in self.chunkings})
        ):
            raise ValueError(
                "give at least one candidate chunking, each with a size of its own"
            )

    @classmethod
    def named(
        cls, chunkings: list[dict] | None = None, **models: Any
    ) -> CandidateConfig:
        return cls(
            ModelConfig.named(**models) if models else cls.models,
            (
                cls.chunkings
                if chunkings is None
                else tuple(ChunkingConfig(**options) for options in chunkings)
            ),
        )


@dataclass(frozen=True)
class Settings:
    source: WikiSource = WikiSource()
    chunking: ChunkingConfig = ChunkingConfig()
    layers: LayerSchemas = LayerSchemas()
    models: ModelConfig = ModelConfig()
    answering: AnswerConfig = AnswerConfig()
    approximation: AnnConfig = AnnConfig()
    candidates: CandidateConfig = CandidateConfig()
    content_chunking: ContentChunkingConfig = ContentChunkingConfig()
    compression: ProductQuantizationConfig = ProductQuantizationConfig()
    drift: SchemaDriftPolicy = SchemaDriftPolicy()

    @classmethod
    def load(cls, path: str | None = None) -> Settings:
        """Load settings from a TOML file with one optional section per field.

        Credentials default to the ``WIKI_USERNAME`` and ``WIKI_PASSWORD`` environment variables.
        """
        sections = {}
        if path:
            with open(path, "rb") as file:
                sections = tomllib.load(file)
        source = {
            "username": os.getenv("WIKI_USERNAME"),
            "password": os.getenv("WIKI_PASSWORD"),
        }
        for key, value in sections.pop("source", {}).items():
            source[key] = tuple(value) if isinstance(value, list) else value
        if "resources" in source:
            source["resources"] = tuple(
                ApiResource(**options) for options in source["resources"]
            )
        settings = cls(
            WikiSource(**source),
            ChunkingConfig(**sections.pop("chunking", {})),
            LayerSchemas(**sections.pop("layers", {})),
            ModelConfig.named(**sections.pop("models", {})),
            AnswerConfig(**sections.pop("answering", {})),
            AnnConfig(**sections.pop("approximation", {})),
            CandidateConfig.named(**sections.pop("candidates", {})),
            ContentChunkingConfig(**sections.pop("content_chunking", {})),
            ProductQuantizationConfig(**sections.pop("compression", {})),
            SchemaDriftPolicy(**sections.pop("drift", {})),
        )
        if sections:
            raise ValueError(f"unknown sections in {path}: {', '.join(sections)}")
        return settings


DEFAULT_SETTINGS = Settings()
