"""Test that a worker's cache of encoded words stays bounded regardless of word length."""

from random import Random

from sentencepiece import SentencePieceProcessor

from mandilake.llm import pieces


def test_cache_stays_bounded_for_paragraphs_without_spaces(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 1_000)
    model, rng = pieces.load_model(), Random(8)
    codec = pieces.PieceCodec(model)
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    for _ in range(60):
        # Generate synthetic text from random CJK characters.
        paragraph = "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(2_000))
        assert codec.encode(paragraph).tolist() == reference_tokenizer.encode(paragraph)
        assert sum(map(len, codec._encoded)) <= 1_000 * pieces.CHARS_PER_WORD + len(
            paragraph
        )
