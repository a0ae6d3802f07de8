"""Connected components, shortest paths and betweenness for many graphs at once."""
