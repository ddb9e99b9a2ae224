from eventscope.cli import main

if __name__ == "__main__":
    print(main())
