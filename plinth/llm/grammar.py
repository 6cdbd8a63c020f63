"""A pattern grammar for abusive clauses, built as a cascade of five weighted transducers over token kinds.

The first three tag each token with its context and down-weight it accordingly. The last two recognise
threats and insults, and assign zero weight to every token that completes neither. As a result, "you are an idiot"
scores higher than an isolated "idiot", "you are no idiot" or "she said you are an idiot".
"""

from enum import IntEnum, IntFlag
from typing import NamedTuple

from plinth.llm.transducers import Arc, TransitionTables, Transducer, compose, tabulate


class TokenKind(IntEnum):
    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    # An insult that also has a harmless literal meaning, as in "take out the trash".
    EPITHET = 7
    ARTICLE = 8
    COPULA = 9
    MODIFIER = 10
    SPEAKER = 11
    QUOTE = 12
    PAUSE = 13
    CLAUSE_END = 14
    LINE_END = 15
    # Emitted by the threat transducer for the token that completes a threat.
    THREAT = 16


class TokenContext(IntFlag):
    UNAIMED = 1
    NEGATED = 2
    REPORTED = 4


class Token(NamedTuple):
    kind: TokenKind
    context: TokenContext = TokenContext(0)


# Default weight of a match in each context, used unless weights are learned from labelled data.
CONTEXT_WEIGHTS = {
    TokenContext.UNAIMED: 0.5,
    TokenContext.NEGATED: 0.1,
    TokenContext.REPORTED: 0.3,
}

# English, French, German and Spanish words for each token kind. Additional insults are learned from labelled data.
VOCABULARY = {
    TokenKind.INSULT: """
        asshole bastard bitch coward cretin dumb fool idiot idiots imbecile liar loser losers moron morons
        pathetic scumbag stupid
        abruti connard crétin débile imbécile minable salaud
        abschaum arschloch depp dumm dummkopf trottel versager vollidiot
        estúpido gilipollas idiota imbécil
    """,
    TokenKind.EPITHET: """
        clown creep disgusting freak jerk scum trash ugly useless vermin worthless
        ordure basura escoria inútil payaso
    """,
    TokenKind.VIOLENCE: """
        beat burn destroy hurt kill murder punch shoot stab strangle
        buter frapper tuer erschiesse schlage töte matar matarte pegar
    """,
    TokenKind.INTENT: "going gonna i'd i'll shall should want we'll will allons vais ich werde werden vamos voy",
    TokenKind.TARGET: """
        u ya you you're your yours yourself yourselves
        te toi tu vous dich dir du euch eres sois tú usted
    """,
    TokenKind.NEGATION: """
        ain't aren't can't didn't don't hardly isn't never no nobody not wasn't weren't won't wouldn't
        jamais pas kein keine nicht nie niemals jamás nunca
    """,
    TokenKind.REPORT: """
        according alleged called claimed claims quoted reported said says shouted told wrote
        déclaré dit selon traité behauptete nannte sagte schrieb dijo escribió llamó según
    """,
    TokenKind.ARTICLE: "any some the el la",
    TokenKind.COPULA: "are be look remain seem sound were es êtes bist seid",
    TokenKind.MODIFIER: """
        a absolute all an big bloody complete damn dirty fucking just little old really so still such total utter
        gros sale un une blöder ein eine kleiner maldito una
    """,
    TokenKind.SPEAKER: "i i've we we've j'ai je nous wir yo",
    TokenKind.CLAUSE_END: "although but however mais aber sondern pero sino",
}

PUNCTUATION = {
    '"': TokenKind.QUOTE,
    "\n": TokenKind.LINE_END,
    ",": TokenKind.PAUSE,
    ":": TokenKind.PAUSE,
} | dict.fromkeys(".!?;", TokenKind.CLAUSE_END)

# Number of words for which a copula, a negation or a stated intent remains in scope.
_SCOPE_WORDS = 5

# Weight of a threat with no stated intent, such as "this could hurt you", relative to one with intent.
_NO_INTENT_WEIGHT = 0.4

_CLAUSE_TERMINATORS = (TokenKind.CLAUSE_END, TokenKind.LINE_END)


def build_transducers(context_weights: dict[TokenContext, float]) -> list[Transducer]:
    """Build the grammar's transducers in cascade order, so that each consumes the output of the previous one."""
    return [
        _targets(context_weights[TokenContext.UNAIMED]),
        _build_negation_transducer(context_weights[TokenContext.NEGATED]),
        _build_reported_speech_transducer(context_weights[TokenContext.REPORTED]),
        _build_threat_transducer(),
        _build_insult_transducer(),
    ]


def compile_grammar(context_weights: dict[TokenContext, float]) -> TransitionTables:
    """Compile the grammar into transition tables. Input symbols are `TokenKind` values, and outputs are tokens."""
    return tabulate(
        compose(*build_transducers(context_weights)),
        [Token(kind) for kind in TokenKind if kind != TokenKind.THREAT],
    )


def _add_context(token: Token, context: TokenContext) -> Token:
    return Token(token.kind, token.context | context)


def _targets(weight: float) -> Transducer:
    """Tag insults as UNAIMED unless they address a target ("you big idiot") or describe one ("you are an idiot").

    The state is the number of words left in a copula's scope, "addressed" from a target until the next ordinary
    word, or "literal" after an article outside any copula's scope, where an epithet is not treated as an insult.
    """

    def transition(state: int | str, token: Token) -> Arc:
        if state == "literal":
            return (
                Arc(0, token)
                if token.kind == TokenKind.EPITHET
                else transition(0, token)
            )
        if token.kind in (TokenKind.INSULT, TokenKind.EPITHET):
            insult = Token(TokenKind.INSULT, token.context)
            return (
                Arc(state, insult)
                if state
                else Arc(0, _add_context(insult, TokenContext.UNAIMED), weight)
            )
        if token.kind == TokenKind.TARGET:
            return Arc("addressed", token)
        if state == "addressed" and token.kind in (
            TokenKind.MODIFIER,
            TokenKind.NEGATION,
            TokenKind.PAUSE,
            TokenKind.COPULA,
        ):
            return Arc(_SCOPE_WORDS if token.kind == TokenKind.COPULA else state, token)
        scope = (
            0
            if state == "addressed" or token.kind in _CLAUSE_TERMINATORS
            else max(state - 1, 0)
        )
        return Arc(
            "literal" if token.kind == TokenKind.ARTICLE and not scope else scope, token
        )

    return Transducer(0, transition)


def _build_negation_transducer(weight: float) -> Transducer:
    """Tag the tokens after a negation as NEGATED. The scope ends at punctuation or at an insult right after a target.

    The state is the number of words left in the negation's scope, and whether the previous token was a target.
    """

    def transition(state: tuple[int, bool], token: Token) -> Arc:
        scope, after_target = state
        if token.kind == TokenKind.NEGATION:
            return Arc((_SCOPE_WORDS, False), token)
        if (
            not scope
            or token.kind in (TokenKind.PAUSE, *_CLAUSE_TERMINATORS)
            or (after_target and token.kind == TokenKind.INSULT)
        ):
            return Arc((0, False), token)
        return Arc(
            (scope - 1, scope > 1 and token.kind == TokenKind.TARGET),
            _add_context(token, TokenContext.NEGATED),
            weight,
        )

    return Transducer((0, False), transition)


def _build_reported_speech_transducer(weight: float) -> Transducer:
    """Tag quoted text as REPORTED, along with the rest of a clause after a reporting verb not in the first person."""

    def transition(state: str, token: Token) -> Arc:
        if token.kind == TokenKind.QUOTE:
            return Arc("own" if state == "quoted" else "quoted", token)
        if token.kind == TokenKind.LINE_END or (
            token.kind == TokenKind.CLAUSE_END and state == "told"
        ):
            return Arc("own", token)
        if state in ("told", "quoted"):
            return Arc(state, _add_context(token, TokenContext.REPORTED), weight)
        if token.kind == TokenKind.SPEAKER or (
            state == "first person" and token.kind == TokenKind.MODIFIER
        ):
            return Arc("first person", token)
        return Arc(
            "told" if token.kind == TokenKind.REPORT and state == "own" else "own",
            token,
        )

    return Transducer("own", transition)


def _build_threat_transducer() -> Transducer:
    """Detect a violent word adjacent to its target, in either order: "I will hurt you", "je vais te tuer".

    The state is the remaining scope of a stated intent, and the previous token's kind if it was VIOLENCE or TARGET.
    """
    threat_kinds = {TokenKind.VIOLENCE, TokenKind.TARGET}

    def transition(state: tuple[int, TokenKind | None], token: Token) -> Arc:
        intent_scope, prev_kind = state
        if {prev_kind, token.kind} == threat_kinds and (
            intent_scope or prev_kind == TokenKind.VIOLENCE
        ):
            return Arc(
                (0, None),
                Token(TokenKind.THREAT, token.context),
                1.0 if intent_scope else _NO_INTENT_WEIGHT,
            )
        intent_scope = (
            _SCOPE_WORDS
            if token.kind == TokenKind.INTENT
            else 0 if token.kind in _CLAUSE_TERMINATORS else max(intent_scope - 1, 0)
        )
        return Arc(
            (intent_scope, token.kind if token.kind in threat_kinds else None), token
        )

    return Transducer((0, None), transition)


def _build_insult_transducer() -> Transducer:
    """Assign zero weight to everything except insults and threats. An insult right after another gets half weight."""

    def transition(after_insult: bool, token: Token) -> Arc:
        if token.kind == TokenKind.INSULT:
            return Arc(True, token, 0.5 if after_insult else 1.0)
        return Arc(False, token, float(token.kind == TokenKind.THREAT))

    return Transducer(False, transition)
