"""Buyer analytics: conversion funnels, activity, retention and customer value."""
