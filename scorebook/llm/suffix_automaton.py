"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Sequence
from operator import itemgetter

# (start, end, document): a half-open word range and the lowest document number containing each of its n-grams.
Match = tuple[int, int, int]


class SuffixAutomaton:
    """Index that maps every contiguous word sequence in the passages to the lowest-numbered document containing it.

    The automaton has at most two states per word. Construction and matching both run in linear time.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        """Build the automaton from (document number, words) pairs. Words must not be None."""
        self._moves = transitions = [{}]
        self._links = links = [-1]
        self._lengths = lengths = [0]
        # Passages are added in document order, so a state first occurs in its lowest-numbered document.
        self._documents = documents = [0]
        last = 0
        for document, words in sorted(passages, key=itemgetter(0)):
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                lengths.append(lengths[state] + 1)
                links.append(0)
                documents.append(document)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state >= 0:
                    links[last] = self._exact_successor(state, word)

    def matches(self, words: Iterable[Hashable], min_words: int) -> list[Match]:
        """Return the maximal spans whose n-grams of length ``min_words`` all first occur in the same document.

        Uses matching statistics: for each position, the longest sequence ending there that occurs in a passage.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        spans: list[Match] = []
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < min_words:
                continue
            # The trailing n-gram may occur in an earlier document than the full match.
            while lengths[links[state]] >= min_words:
                state = links[state]
            match_length = min_words
            document = self._documents[state]
            extends_previous = (
                spans and spans[-1][1] == end - 1 and spans[-1][2] == document
            )
            spans.append(
                (spans.pop()[0] if extends_previous else end - min_words, end, document)
            )
        return spans

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        self._documents.append(self._documents[target])
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
