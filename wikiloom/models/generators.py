"""Generators that complete a column of prompts. The output is the prompt followed by the answer."""

import functools
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat_ws, regexp_extract

DEFAULT_ANSWER_TOKENS = 512


class Generator(ABC):
    @property
    def name(self) -> str:
        """The answer cache key, covering the model and every setting that affects its output."""
        return f"{type(self).__qualname__}{vars(self)}"

    @abstractmethod
    def generate(self, prompt: Column) -> Column:
        """Return each prompt followed by its completion."""


@dataclass(frozen=True)
class ExtractiveGenerator(Generator):
    """Answers by quoting the start of the top-ranked hit. Runs in the JVM and needs no model."""

    characters: int = 200

    @property
    def name(self) -> str:
        return f"extractive:{self.characters}"

    def generate(self, prompt: Column) -> Column:
        excerpt = regexp_extract(
            prompt, rf"\nContent: ([^\n]{{0,{self.characters}}})", 1
        )
        return concat_ws(" ", prompt, excerpt)


@dataclass(frozen=True)
class LanguageModelGenerator(Generator):
    """A causal language model in half precision. Executors need ``transformers`` and ``torch``.

    Decoding is greedy, so a retried task produces the same answers.
    """

    model: str
    max_new_tokens: int = DEFAULT_ANSWER_TOKENS
    batch_size: int = 8

    @property
    def name(self) -> str:
        return f"transformers:{self.model}, {self.max_new_tokens} tokens"

    def generate(self, prompt: Column) -> Column:
        def complete_prompts(prompts: pa.Array) -> pa.Array:
            outputs = _load_language_model(self.model)(
                prompts.to_pylist(),
                batch_size=self.batch_size,
                max_new_tokens=self.max_new_tokens,
                do_sample=False,
            )
            return pa.array(
                [output[0]["generated_text"] for output in outputs], prompts.type
            )

        return arrow_udf(complete_prompts, "string")(prompt)


def create_generator(
    name: str, max_new_tokens: int = DEFAULT_ANSWER_TOKENS
) -> Generator:
    """Create a generator: ``extractive``, ``extractive:CHARACTERS`` or ``transformers:MODEL``."""
    kind, _, model = name.partition(":")
    if name == "extractive":
        return ExtractiveGenerator()
    if kind == "extractive" and model.isdecimal():
        return ExtractiveGenerator(int(model))
    if kind == "transformers" and model:
        return LanguageModelGenerator(model, max_new_tokens)
    raise ValueError(f"unknown generator {name!r}")


@functools.cache
def _load_language_model(model: str) -> Any:
    try:
        import transformers
    except ImportError as error:
        raise ImportError(
            "language models need the 'neural' extra on every executor"
        ) from error
    pipeline = transformers.pipeline(
        "text-generation", model, dtype="float16", device_map="auto"
    )
    # Batched generation needs left padding so that all prompts end at the same position.
    pipeline.tokenizer.padding_side = "left"
    if pipeline.tokenizer.pad_token is None:
        pipeline.tokenizer.pad_token = pipeline.tokenizer.eos_token
    return pipeline
