"""Customer segmentation: feature scaling, k-means, silhouette scores, DBSCAN and cluster profiles."""
