"""Plain single-process readings of what the corpus queries return, for comparison."""

import hashlib
import heapq
import re
from collections import defaultdict

import xxhash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def repeated_lines(docs):
    space, where = " \t\n\v\f\r", defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            key = lower(line.strip(space))
            if len(key) >= 10:
                where[key].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(where[lower(x.strip(space))]) < 2 or min(where[lower(x.strip(space))]) == i]
        out.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return sorted(out)


def simhash_components(docs, distance=2):
    prints = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    label[a], changed = label[b], True
    return sorted((i, f"{p:016x}", label[i]) for i, p in prints.items())


def benchmark_hits(docs, items):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = []
    for item, text in items:
        w = words.findall(lower(text or ""))
        windows += [(item, w[j:j + 10]) for j in range(max(1, len(w) - 9))] if w else []
    out = []
    for i, text in docs:
        w, hit, found = words.findall(lower(text or "")), set(), set()
        for item, window in windows:
            for j in range(len(w) - len(window) + 1):
                if w[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item))
        out.append((i, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return sorted(out)


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def license_places(docs):
    out = []
    for i, text in docs:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        places = [(j, label) for phrase, label in PHRASES.items() for j in range(len(w)) if w[j:j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in places]
        out.append((i, len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    return sorted(out)


def edited_texts(docs):
    docs = sorted((i, text or "") for i, text in docs)
    out = []
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1], strict=True):
        cut = len(text) // 2
        out.append((i, len(text), sha(text[:len(text) - cut] + after[:cut])))
    return out


def luhn(digits):
    total = 0
    for place, d in enumerate(reversed(digits)):
        d = int(d) * (1 + place % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text):
    number = re.compile("[0-9]")
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m.group().split("."))) < 256]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = number.findall(m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(number.findall(m.group())) <= 15]


def secrets(text):
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m.group(2)) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def joined(spans):
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def repeated_passages(docs, length=50):
    first = {}
    for i, text in docs:
        raw = (text or "").encode()
        for at in range(len(raw) - length + 1):
            first[raw[at:at + length]] = min(i, first.get(raw[at:at + length], i))
    out = []
    for i, text in docs:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if first[raw[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        kept = bytes(c for c, x in zip(raw, gone, strict=True) if not x)
        runs = sum(1 for at, x in enumerate(gone) if x and not (at and gone[at - 1]))
        out.append((i, len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def in_order(rows):
    """conv_id -> its (turn, role, text) rows by turn, then by a digest of role and text."""
    conversations = defaultdict(list)
    for i, turn, role, text in rows:
        if i is not None:
            role, text = role or "", text or ""
            key = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
            conversations[i].append((turn is not None, turn or 0, key, (turn, role, text)))
    return {i: [row for *_, row in sorted(turns)] for i, turns in conversations.items()}


def trie(conversations):
    """Nodes of the trie over conv_id -> [(role, text)]."""
    members, ends, following, totals, out = defaultdict(list), defaultdict(list), defaultdict(set), {}, []
    for i, turns in conversations.items():
        turns = tuple(turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
            if depth:
                following[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(i)
    for opening in sorted(members, key=len, reverse=True):
        after, here = following[opening], members[opening]
        saved = (len(here) - 1) * len(opening[-1][1]) if opening else 0
        totals[opening] = (sum(totals[x][0] for x in after) or 1, saved + sum(totals[x][1] for x in after))
        out.append((min(here), len(opening), min(members[opening[:-1]]) if opening else None, len(here), len(after), *totals[opening],
                    sha(",".join(map(str, sorted(ends[opening]))))))
    return sorted(out, key=str)


def cheapest_repair(turns):
    """(cost, edits, repaired turns) by a search over all edits of (role, text, fault) rows, cheapest and least first."""
    names, following = {"u": "user", "a": "assistant"}, {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        new = following[last]
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                if role[:1] == new or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (more, edits + "K", i + 1, role[:1], (*out, (role, text))))
                heapq.heappush(heap, (more + 2, edits + "R", i + 1, new, (*out, (names[new], text))))
        heapq.heappush(heap, (cost + 2, edits + "I", i, new, (*out, (names[new], ""))))


def repair(turns):
    """blank, duplicate, truncated, illegal, cost, edits and the hash of the repaired (turn, role, text) rows."""
    seen, rows = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, edits, kept = cheapest_repair(rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (*(sum(fault == x for *_, fault in rows) for x in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            sha("\n".join(f"{role}:{text}" for role, text in kept)))
