"""Read-only analyses of feeds, category trees and the catalog."""
