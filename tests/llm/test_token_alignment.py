import hashlib
import os
from collections import defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storepulse.llm.token_alignment import align_tokens, byte_level_tokens, piece_tokens
from storepulse.llm.token_files import read_vocabulary
from tests.llm.rows import SCHEMA, documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def groups_of(text: str, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Both whole texts encoded at once, cut where tokens of both end."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a, bytes_b = byte_level_tokens(a), piece_tokens(b)
    whole = (" " + text).encode()
    if b"".join(bytes_a[i] for i in ids_a) != whole or b"".join(bytes_b[i] for i in ids_b) != whole:
        return []
    ends = []
    for ids, parts in ((ids_a, bytes_a), (ids_b, bytes_b)):
        at, own = 0, {}
        for i in ids:
            at += len(parts[i])
            own[at] = i
        ends.append(own)
    groups, now = [], ([], [])
    for at in sorted(ends[0].keys() | ends[1].keys()):
        for side in (0, 1):
            if at in ends[side]:
                now[side].append(ends[side][at])
        if at in ends[0] and at in ends[1]:
            groups.append(now)
            now = ([], [])
    return groups


def test_alignment_equals_whole_texts_encoded_one_by_one(spark):
    a, b = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=MODEL)
    a.encode_special_tokens = True
    odd = [" ", "a ", "  two  spaces\n\n next", "tab\tand\r\nline", "x▁y", "1,000.5 don't!?", "<s> </s> <unk> <0x41>",
           " no break　space", "nul \x00 byte", "\U0001F600\U0001F600 smile", "é combined",
           "it's.\nThe end;here", "'s 'll", " \n \n x"]
    rows = documents() + [(1000 + k, text, "own") for k, text in enumerate(odd * 2)]
    groups = {doc_id: groups_of(text, a, b) if text else [] for doc_id, text, _ in rows}
    links = {d: [(x, y) for g in own for x in g[0] for y in g[1]] for d, own in groups.items()}
    holders, highest = defaultdict(int), defaultdict(int)
    for own in links.values():
        for pair in set(own):
            holders[pair] += 1
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    expected = [(
        d, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links[d]),
        sum(holders[p] == highest[p[0]] for p in links[d]), sum(holders[p] for p in links[d]),
        hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own).encode()).hexdigest()
        if own else "") for d, own in groups.items()]
    with open(MODEL, "rb") as file:
        found = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), read_vocabulary(VOCABULARY), file.read())
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert sum(not own for own in groups.values()) == 4  # null, empty and the two with U+2581
    assert align_tokens(spark.createDataFrame([], SCHEMA), read_vocabulary(VOCABULARY), b"").count() == 0
