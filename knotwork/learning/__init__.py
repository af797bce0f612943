"""Graph ML: node classification, entity resolution, link prediction, risk and role models."""
