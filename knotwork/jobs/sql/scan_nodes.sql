SELECT * FROM nodes
