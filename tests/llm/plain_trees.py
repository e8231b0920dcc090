"""Pure-Python reference implementations of Merkle manifests and prefix tries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256

from tests.llm.corpus import split_words


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(value: object) -> tuple:
    return (
        (False,)
        if value is None
        else (True, value.encode() if isinstance(value, str) else value)
    )


def compute_leaf_hash(row: Mapping) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _build_merkle_tree(hashes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of ``hashes`` and an inclusion proof for each hash."""
    if len(hashes) == 1:
        return hashes[0], [[]]
    groups = [hashes[start : start + arity] for start in range(0, len(hashes), arity)]
    root, parent_proofs = _build_merkle_tree(
        [digest(*group) for group in groups], arity
    )
    return root, [
        [
            {"place": position, "siblings": group[:position] + group[position + 1 :]},
            *proof,
        ]
        for group, proof in zip(groups, parent_proofs)
        for position in range(len(group))
    ]


def build_merkle_proofs(rows: Sequence[Mapping], arity: int = 16) -> list[dict]:
    by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            nulls_first_key(row["source"]),
            nulls_first_key(row["doc_id"]),
            compute_leaf_hash(row),
        ),
    ):
        by_source[row["source"]].append(
            {
                "doc_id": row["doc_id"],
                "source": row["source"],
                "leaf": compute_leaf_hash(row),
            }
        )
    subtrees = [
        _build_merkle_tree([record["leaf"] for record in records], arity)
        for records in by_source.values()
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        record | {"subroot": subroot, "root": root, "proof": leaf_proof + subroot_proof}
        for records, (subroot, leaf_proofs), subroot_proof in zip(
            by_source.values(), subtrees, subroot_proofs
        )
        for record, leaf_proof in zip(records, leaf_proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: Sequence[Mapping]) -> str:
    for step in proof:
        node_hash = digest(
            *step["siblings"][: step["place"]],
            node_hash,
            *step["siblings"][step["place"] :],
        )
    return node_hash


def build_trie_nodes(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return one tuple per trie node, in ascending order.

    Each holds the node's minimum conversation ID, its depth, the parent's minimum conversation ID, the counts of
    conversations, children, leaves and saved words, and a digest of the IDs of conversations ending at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaf_counts, saved_words, nodes = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        node_saved_words = (
            (len(members[node]) - 1) * len(split_words(node[-1][1])) if node else 0
        )
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        saved_words[node] = node_saved_words + sum(
            saved_words[child] for child in children[node]
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in members[node]
            if len(conversations[conv_id]) == len(node)
        )
        parent_min_id = members[node[:-1]][0] if node else None
        counts = (
            len(members[node]),
            len(children[node]),
            leaf_counts[node],
            saved_words[node],
        )
        nodes.append(
            (members[node][0], len(node), parent_min_id, *counts, digest(terminal_ids))
        )
    return sorted(nodes)
