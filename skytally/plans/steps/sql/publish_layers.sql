-- Views hold the same rows as stored layers.
SELECT * FROM build_layers
