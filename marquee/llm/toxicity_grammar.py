"""A grammar of abusive clauses, implemented as a cascade of five weighted transducers over word classes.

Each transducer passes its input through and adds uppercase tags for what it detects. The last emits only the tags and
clause boundaries. A clause with one plain insult has weight 1.
"""

from __future__ import annotations

from functools import cache, reduce

from marquee.llm.transducers import Arc, Transducer, compose, tabulate

# English words and punctuation by class. Contractions are split at the apostrophe, which leaves "t" and "ll".
LEXICON = {
    "insult": "asshole assholes bastard bastards bitch cretin dimwit dumbass halfwit idiot idiotic idiots imbecile "
    "imbeciles jackass lowlife moron moronic morons nitwit scumbag scumbags",
    # Adjectives and nouns that are only offensive when they target a person.
    "slight": "brainless disgusting dumb filthy pathetic repulsive stupid ugly useless vile worthless",
    "name": "clown clowns coward cowards creep filth fool fools freak freaks garbage jerk liar liars loser losers "
    "parasite parasites pig pigs scum trash vermin",
    # "slay" verbs are violent whenever their object is a person; "attack" verbs also have many benign uses.
    "slay": "behead kill kills lynch murder murders rape slaughter stab stabs strangle torture",
    "attack": "beat break burn choke cut destroy drown hang hit hurt kick punch shoot shoots slit smash",
    "perish": "bleed die dies executed exterminated hanged killed lynched murdered rot rots shot suffer suffers",
    "doom": "dead death hell",
    "future": "going gonna ll shall will won would",
    "ought": "deserve deserves must need needs ought should",
    "wish": "hope wanna want wish",
    "go": "go",
    "speaker": "i we",
    "you": "u ya you",
    "self": "yourself yourselves",
    "one": "he she",
    "they": "somebody someone they",
    "object": "her him them",
    "owner": "his their ur your",
    "kin": "children face family father head kids legs mom mother neck skull teeth throat wife",
    "negation": "aint arent cannot dont hardly isnt neither never no nobody nor not t wont",
    "opinion": "believe believes consider mean saying think thinks",
    "be": "am are aren be been being is isn look looks m r re s sound was were",
    "article": "a an some the",
    "filler": "absolute all bro complete dude even ever fucking just little nothing of piece please really so such "
    "that to total utter very ' ’",
    "place": "at by in on up with",
    "link": "and because if or when who",
    "report": "alleged called calling calls claimed claims posted quoted reported said says shouted told tweeted "
    "wrote yelled",
    "contrast": "although but however though yet",
    "quote": '" “ ” „ « »',
    "pause": ", ; : ( )",
    "stop": ". ! ? 。 ！ ？",
}
ALPHABET = ("word", "newline", *LEXICON)

# A line needs at least one of these symbols to contain an abusive clause.
ABUSIVE_SYMBOLS = ("insult", "slight", "name", "slay", "attack", "perish")
MILD_SYMBOLS = ("slight", "name")

END = "END"
ABUSE_LABELS = frozenset({"INSULT", "THREAT"})


def _reported_speech_transition(state: str, symbol: str) -> Arc:
    """Emit clause boundaries and down-weight clauses that are quoted or follow another speaker's reporting verb."""
    if state == "quoted":
        if symbol not in ("quote", "pause", "contrast", "stop", "newline"):
            return Arc(state, ("word" if symbol == "report" else symbol,))
        return Arc(
            "direct" if symbol in ("quote", "newline") else state,
            ("REPORTED", END),
            0.1,
        )
    if (state, symbol) == ("saying", "pause"):
        return Arc(state)
    if (state, symbol) in (("own", "report"), ("filled", "contrast")):
        # "I said ..." does not report someone else's speech, and "nothing but ..." is not a clause boundary.
        return Arc("direct", ("filler",))
    if symbol in ("report", "quote", "pause", "contrast", "stop", "newline"):
        next_state = {"report": "saying", "quote": "quoted"}.get(symbol, "direct")
        return (
            Arc(next_state, ("REPORTED", END), 0.1)
            if state == "indirect"
            else Arc(next_state, (END,))
        )
    if state in ("saying", "indirect"):
        return Arc("indirect", (symbol,))
    return Arc({"speaker": "own", "filler": "filled"}.get(symbol, "direct"), (symbol,))


def _negation_transition(state: str, symbol: str) -> Arc:
    """Down-weight abuse directly after a negation, or anywhere in a clause that begins like "I do not think"."""
    if symbol == END:
        return Arc("plain", (symbol,))
    if symbol == "negation":
        return Arc("denying" if state == "plain" else "plain", ("filler",))
    if state != "plain" and symbol in ABUSIVE_SYMBOLS:
        return Arc(state, ("NEGATED", symbol), 0.05)
    if state == "denying" and symbol not in (
        "filler",
        "article",
        "be",
        "future",
        "ought",
        "wish",
    ):
        return Arc("doubting" if symbol == "opinion" else "plain", (symbol,))
    return Arc(state, (symbol,))


# Threat detection transitions by state and symbol. Unlisted symbols fall back to the "idle" state's transitions.
_VICTIM_TRANSITIONS = {
    "you": "threat",
    "self": "threat",
    "object": "threat",
    "owner": "owning",
}
_VIOLENCE_TRANSITIONS = {"slay": "slaying", "attack": "attacking"}
_THREAT_TRANSITIONS = {
    "idle": {
        "speaker": "speaking",
        "you": "addressing",
        "one": "naming",
        "they": "naming",
    },
    "opening": {"go": "sending", "wish": "wishing", **_VIOLENCE_TRANSITIONS},
    "sending": {"perish": "curse", "link": "sending", **_VIOLENCE_TRANSITIONS},
    "speaking": {
        "be": "speaking",
        "future": "planning",
        "ought": "planning",
        "wish": "wishing",
    },
    "planning": {"future": "planning", "word": "acting", **_VIOLENCE_TRANSITIONS},
    "acting": {"you": "pursuing"},
    "pursuing": {"word": "pursuing", "link": "planning"},
    "addressing": {"be": "addressing", "future": "foretelling", "ought": "judging"},
    "foretelling": {"perish": "curse"},
    "naming": {"ought": "judging"},
    "judging": {
        "be": "judging",
        "go": "sending",
        "perish": "curse",
        **_VIOLENCE_TRANSITIONS,
    },
    "wishing": {
        **dict.fromkeys(("you", "one", "they", "object", "kin"), "cursing"),
        "owner": "wishing",
        **_VIOLENCE_TRANSITIONS,
    },
    "cursing": {
        "future": "cursing",
        "be": "cursing",
        "perish": "curse",
        "doom": "curse",
        **_VIOLENCE_TRANSITIONS,
    },
    "slaying": _VICTIM_TRANSITIONS,
    "attacking": {
        "you": "striking",
        "self": "striking",
        "owner": "owning",
        "place": "damning",
    },
    "damning": {"doom": "curse"},
    "owning": {"slight": "owning", "kin": "threat"},
    # "Shoot you an email" and "beat you at chess" can only be disambiguated after the object.
    "striking": {
        **dict.fromkeys((*ALPHABET, END), "threat"),
        "article": "idle",
        "place": "aiming",
    },
    "aiming": {"article": "aiming", "owner": "aiming", "kin": "threat", END: "threat"},
}
_THREAT_WEIGHTS = {"threat": 2.0, "curse": 0.7}


def _threat_transition(state: str, symbol: str) -> Arc:
    """Tag clauses in which the speaker plans, commands or incites violence against a person, or wishes them harm."""
    if symbol == "filler" or (symbol != END and (state == "done" or symbol.isupper())):
        return Arc(state, (symbol,))
    next_state = _THREAT_TRANSITIONS.get(state, {}).get(symbol) or _THREAT_TRANSITIONS[
        "idle"
    ].get(symbol, "idle")
    if next_state in _THREAT_WEIGHTS:
        return Arc(
            "opening" if symbol == END else "done",
            ("THREAT", symbol),
            _THREAT_WEIGHTS[next_state],
        )
    return Arc("opening" if symbol == END else next_state, (symbol,))


# Target detection transitions, with the same fallback. A noun counts unless another follows it, as in "a pig farmer".
_TARGET_TRANSITIONS = {
    "idle": {
        "you": "addressing",
        "one": "naming",
        "they": "grouping",
        "owner": "owning",
    },
    "addressing": {"be": "describing", "slight": "aimed", "name": "calling"},
    "naming": {"be": "describing"},
    "grouping": {"be": "classing"},
    "owning": {"kin": "naming", "slight": "belittling"},
    "belittling": {"slight": "belittling", "kin": "aimed"},
    "describing": {
        "be": "describing",
        "article": "describing",
        "slight": "aimed",
        "name": "calling",
    },
    "classing": {"article": "classing", "slight": "classing", "name": "calling"},
    "calling": {**dict.fromkeys((*ALPHABET, END), "aimed"), "word": "idle"},
}
_PERSON_SYMBOLS = ("you", "self", "one", "they", "object", "kin")


def _target_transition(state: str, symbol: str) -> Arc:
    """Tag mentions of a person, and clauses in which a mild word targets a person."""
    if symbol == "filler" or (symbol != END and symbol.isupper()):
        return Arc(state, (symbol,))
    next_state = _TARGET_TRANSITIONS[state].get(symbol) or _TARGET_TRANSITIONS[
        "idle"
    ].get(symbol, "idle")
    tags = ("TARGETED",) * (next_state == "aimed") + ("PERSON",) * (
        symbol in _PERSON_SYMBOLS
    )
    return Arc("idle" if next_state == "aimed" else next_state, (*tags, symbol))


def _insult_transition(state: tuple[int, bool, int], symbol: str) -> Arc:
    """Tag insults, weight the clause by its insult count (capped at three), and drop the word symbols.

    The weight is tripled if the clause targets a person. A mild word counts as 0.5 if targeted and 0.1 otherwise.
    """
    count, has_mild, target_level = state
    if symbol == END:
        is_targeted = target_level == 2 or (target_level == 1 and count > 0)
        weight = (min(count + has_mild * (0.5 if is_targeted else 0.1), 3) or 1.0) * (
            3 if is_targeted else 1
        )
        return Arc((0, False, 0), ("TARGETED", END) if is_targeted else (END,), weight)
    count = min(count + (symbol in ("insult", "THREAT")), 3)
    target_level = max(
        target_level, {"PERSON": 1, "TARGETED": 2, "THREAT": 2}.get(symbol, 0)
    )
    should_emit = symbol.isupper() and symbol not in ("PERSON", "TARGETED")
    return Arc(
        (count, has_mild or symbol in MILD_SYMBOLS, target_level),
        ("INSULT",) if symbol in ("insult", *MILD_SYMBOLS) else (symbol,) * should_emit,
    )


CASCADE = (
    Transducer("direct", _reported_speech_transition),
    Transducer("plain", _negation_transition),
    Transducer("opening", _threat_transition),
    Transducer("idle", _target_transition),
    Transducer((0, False, 0), _insult_transition),
)


@cache
def clause_grammar() -> list[list[tuple]]:
    """Compose the five transducers into a single transition table."""
    return tabulate(reduce(compose, CASCADE), ALPHABET)
