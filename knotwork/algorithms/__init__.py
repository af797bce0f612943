"""Algorithms that take several passes over the graph. They run jobs as soon as they are called."""
