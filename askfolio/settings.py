"""Validated settings for the question-answering and survey jobs."""

from dataclasses import dataclass

from askfolio.functions.templates import validate_template

DEFAULT_TEMPERATURE = 0.8
DEFAULT_MAX_OUTPUT_TOKENS = 256

ANSWER_PROMPT = (
    "Answer the question from the excerpts below, in no more than three short sentences. "
    "If they do not settle it, reply that you do not know.\n\n{context}"
)
SUMMARY_PROMPT = (
    "Write one short, faithful summary of what these people replied. "
    "Use a few sentences and leave out details of the survey itself.\n\n{prompt}"
)

# Settings logged as run parameters, by task type.
LOGGED_SETTINGS = {
    "qa": (
        "chunk_size",
        "chunk_overlap",
        "num_chunks",
        "embedding_model",
        "chat_model",
        "temperature",
        "max_output_tokens",
        "system_prompt",
    ),
    "survey": ("prompt_template", "chat_model", "temperature", "max_output_tokens"),
}


@dataclass(frozen=True)
class Chunking:
    """Maximum chunk size and maximum overlap with the previous chunk, in code points."""

    size: int = 900
    overlap: int = 300

    def __post_init__(self):
        if self.size < 1:
            raise ValueError(f"the chunk size must be positive, not {self.size}")
        if not 0 <= self.overlap <= self.size:
            raise ValueError(
                f"the overlap must be from 0 to {self.size}, not {self.overlap}"
            )


@dataclass(frozen=True)
class QaSettings:
    """Chunking, retrieval and generation settings for question answering."""

    chunk_size: int = Chunking.size
    chunk_overlap: int = Chunking.overlap
    num_chunks: int = 4
    temperature: float = DEFAULT_TEMPERATURE
    max_output_tokens: int = DEFAULT_MAX_OUTPUT_TOKENS
    system_prompt: str = ANSWER_PROMPT

    def __post_init__(self):
        Chunking(self.chunk_size, self.chunk_overlap)
        validate_template(self.system_prompt, ["context", "question"])
        if self.num_chunks < 1:
            raise ValueError(
                f"at least one chunk must be retrieved, not {self.num_chunks}"
            )

    @property
    def chunking(self) -> Chunking:
        return Chunking(self.chunk_size, self.chunk_overlap)


@dataclass(frozen=True)
class SummarySettings:
    """Prompt template and generation settings for summarising survey responses."""

    prompt_template: str = SUMMARY_PROMPT
    temperature: float = DEFAULT_TEMPERATURE
    max_output_tokens: int = DEFAULT_MAX_OUTPUT_TOKENS

    def __post_init__(self):
        validate_template(self.prompt_template, ["prompt"])
