"""Friend graph algorithms. Every function takes *links*: a checkpointed, distinct ``(person, friend)`` edge list."""
