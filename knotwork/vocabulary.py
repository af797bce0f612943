"""Node and edge types of a company register graph. Matching is exact and case-sensitive."""

ENTITY = "entity"
OFFICER = "officer"
INTERMEDIARY = "intermediary"
ADDRESS = "address"

OFFICER_OF = "officer_of"
SHAREHOLDER_OF = "shareholder_of"
REGISTERED_ADDRESS = "registered_address"
INTERMEDIARY_OF = "intermediary_of"
SAME_AS = "same_as"

# The edge types that describe an entity's corporate structure.
STRUCTURAL_EDGE_TYPES = (
    OFFICER_OF,
    SHAREHOLDER_OF,
    REGISTERED_ADDRESS,
    INTERMEDIARY_OF,
)
