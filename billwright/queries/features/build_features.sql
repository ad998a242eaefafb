SELECT * EXCLUDE place FROM ${placed_features}
