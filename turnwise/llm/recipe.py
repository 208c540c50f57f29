"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnwise.llm.mixing import WILDCARD, Mixture

# Tokenizer files under TOKENIZER_DIR, and the EOS token id appended to each stored document.
PIECE_MODEL = "piece_bpe_32k.model"
SUBWORD_TOKENIZER = "byte_bpe_50k.json"
SUBWORD_RANKS = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2

# Curated sources by domain. All other sources default to the web domain.
DOMAINS = {
    "news": ["src10", "src11", "src12", "src13"],
    "books": ["src14", "src15", "src16"],
    "science": ["src17", "src18", "src19"],
}

MIXTURE = Mixture(
    weights={
        ("web",): 50,
        ("news",): 20,
        ("books",): 15,
        ("science",): 15,
        (WILDCARD, "en"): 3,
    },
    share=0.8,
    max_epochs=2,
)


def map_source_to_domain(source_col: str) -> Column:
    domain_cases = (
        F.when(F.col(source_col).isin(sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))
