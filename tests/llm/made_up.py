"""Small synthetic test corpora that cover edge cases found in real data."""

import random

from tests.llm.brute_force import Corpus

SYLLABLES = ["ka", "lo", "mi", "Ne", "su", "té", "ßo", "語", "ra", "vi", "du", "po"]
COMMON_WORDS = {
    "en": "the of and to a in is that it".split(),
    "de": "der die und in den von zu das mit".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two  words",
    "\x00 nul\x00bytes \x00",
    "no break em  line 　 wide\u0085 next",
    "emoji 🙂🙃 and é and ▁ and <|endoftext|> it's  <|endoftext|>\n\n<s>",
    "a" * 3000,
    "a" * 700,
    "ab " * 400,
    "line\nline\n\n \n \nline \nline\r\n# * $ % & | < >",
    "12345 67 89.0",
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 6))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    """Generate random sentences in which about 40% of the words are the language's stop words."""
    stop_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(stop_words) + 1)]
    tokens = [
        rng.choices(stop_words, weights)[0] if rng.random() < 0.4 else word.lower()
        for word in words(rng, n_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def corpus(seed: int = 0, long_words: int = 20_000) -> Corpus:
    """Generate a corpus with sparse, random document IDs.

    Includes edge-case texts, exact and near duplicates, a chain of near duplicates, shared passages and one long text.
    """
    rng = random.Random(seed)
    passage, duplicated, chain_text = words(rng, 30), words(rng, 90), words(rng, 120)
    word_lists = [words(rng, rng.randint(1, 80)) for _ in range(25)]
    word_lists += [
        [*words(rng, rng.randint(0, 40)), *passage, *words(rng, rng.randint(0, 8))]
        for _ in range(25)
    ]
    word_lists += [duplicated] * 20 + [
        apply_random_edits(rng, duplicated, rng.randint(1, 5)) for _ in range(70)
    ]
    word_lists += [
        chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(15)
    ]
    word_lists += [apply_random_edits(rng, doc, 1) for doc in word_lists[:10]] + [
        passage * 3,
        [*words(rng, long_words), *duplicated],
    ]
    texts = [" ".join(doc) for doc in word_lists]
    texts += [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in duplicated),
        texts[50].upper(),
    ]
    texts += EDGE_CASE_TEXTS * 2
    ids = rng.sample(range(-50, 1000), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))


def benchmark(corpus: Corpus, seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate benchmark items from corpus excerpts.

    Includes overlapping, short, edited and duplicate items, as well as items with a null ID or no words.
    """
    rng = random.Random(seed)
    word_lists = [
        text.split() for text in corpus.values() if text and len(text.split()) > 40
    ]
    spans = [
        (doc, rng.randrange(20), rng.choice([3, 12, 13, 14, 40]))
        for doc in rng.choices(word_lists, k=40)
    ]
    items = [", ".join(doc[start : start + length]) for doc, start, length in spans]
    items += [
        " ".join(apply_random_edits(rng, rng.choice(word_lists)[:60], 2))
        for _ in range(10)
    ]
    items += [None, "", "?!", "One", "ab ab", "ab " * 20, "words", "two words"]
    return [
        *enumerate(items),
        (3, items[3]),
        (3, items[4]),
        (None, "nul bytes"),
        (100, items[5].upper()),
    ]
