"""Token ids put together from pieces, against the tokenizers library on whole texts."""

import os
import random

import pytest

from runnel.llm.encoding import ChunkEncoder

# Made up for the test: parts of texts that normalisation, endings and special tokens treat in their own ways.
PARTS = [" ", " ", " ", "\n", "\n\n", "  ", "\t", "'s", "'", "it", "E", "É", "İ", "ß", "ª", "µ", "12", "7", "٣", ",", ".", "$$$", "!?",
         "<|endoftext|>", "\u0301", "\u0338", "日本", "word", "Über", "\r\n", "=", "<", "\0", "\x1f", "😀", "ﬁ", "Σας"]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_equal_those_of_whole_texts(encoder):
    draw = random.Random(3)
    texts = ["", *("".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(5000))]
    found = [ids.tolist() for at in range(0, len(texts), 500) for ids in encoder.encode(texts[at:at + 500])]
    assert found == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_a_word_is_encoded_once_whatever_signs_follow(encoder):
    sent, encode = [], encoder._encode
    encoder._encode = lambda texts: sent.extend(texts) or encode(texts)
    encoder.encode(["a stone, a stone. a stone! stone;\nstone"])
    assert sum(text.count(" stone") for text in sent) == 1
