"""The route network as a graph of airports."""
