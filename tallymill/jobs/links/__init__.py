"""Jobs on the page link graph, which is read from adjacency-list text."""
